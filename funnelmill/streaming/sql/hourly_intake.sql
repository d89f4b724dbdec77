-- uses: raw_faults
SELECT
    date_trunc('hour', touched) AS hour_start,
    account_last_touch AS account,
    count(*) AS row_count,
    count(*) FILTER (missing_id) AS missing_id_rows,
    count(*) FILTER (invalid_grade) AS invalid_grade_rows,
    count(*) FILTER (strict_flag(converted_to_mql)) AS mql_rows
FROM raw_faults
GROUP BY hour_start, account
