-- uses: raw_faults
SELECT
    account_last_touch AS account,
    channel_last_touch AS channel,
    count(*) AS row_count,
    count(*) FILTER (missing_id) AS null_id_count,
    count(*) - count(email) AS null_email_count,
    count(*) - count(touched) AS null_last_touch_date_count,
    count(*) FILTER (invalid_grade) AS invalid_icp_score_count,
    count(*) FILTER (duplicate_id) AS duplicate_id_count,
    if(bool_or(missing_id OR email IS NULL OR touched IS NULL OR invalid_grade OR duplicate_id), 'FAIL', 'PASS')
        AS validation_status
FROM raw_faults
GROUP BY account, channel
