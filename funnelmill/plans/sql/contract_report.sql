-- uses: clean_rows
SELECT
    sum((id IS NULL)::INTEGER)::BIGINT AS null_id_count,
    sum((email IS NULL)::INTEGER)::BIGINT AS null_email_count,
    sum((last_touch_date IS NULL)::INTEGER)::BIGINT AS null_last_touch_date_count,
    sum((icp_score NOT SIMILAR TO '[A-D]')::INTEGER)::BIGINT AS invalid_icp_score_count,
    count(id) - count(DISTINCT id) AS duplicate_id_count,
    if(
        greatest(
            null_id_count, null_email_count, null_last_touch_date_count,
            invalid_icp_score_count, duplicate_id_count
        ) > 0,
        'FAIL',
        'PASS'
    ) AS validation_status
FROM clean_rows
