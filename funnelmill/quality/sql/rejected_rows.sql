-- uses: raw_faults
SELECT
    seq,
    id,
    CASE
        WHEN missing_id THEN 'missing_id'
        WHEN duplicate_id THEN 'duplicate_id'
        WHEN email IS NULL THEN 'null_email'
        WHEN touched IS NULL THEN 'bad_last_touch'
        WHEN invalid_grade THEN 'invalid_icp_score'
    END AS reason
FROM raw_faults
WHERE reason IS NOT NULL
