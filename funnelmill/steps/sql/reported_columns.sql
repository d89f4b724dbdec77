-- uses: clean_rows
SELECT
    id, email, last_touch_date, account_last_touch, icp_score, lead_type, country,
    converted_to_mql, converted_to_sal
FROM clean_rows
