-- uses: first_rows
SELECT * EXCLUDE (seq) REPLACE (
    utc_time(created_month) AS created_month,
    utc_time(created_date) AS created_date,
    utc_time(lead_created_month) AS lead_created_month,
    utc_time(lead_created_date) AS lead_created_date,
    utc_time(mql_created_month) AS mql_created_month,
    utc_time(mql_created_date) AS mql_created_date,
    utc_time(sal_created_month) AS sal_created_month,
    utc_time(sal_created_date) AS sal_created_date,
    utc_time(first_touch_date) AS first_touch_date,
    utc_time(last_touch_date) AS last_touch_date,
    loose_flag(is_new_lead) AS is_new_lead,
    loose_flag(converted_to_mql) AS converted_to_mql,
    loose_flag(is_blank_mql) AS is_blank_mql,
    loose_flag(converted_to_sal) AS converted_to_sal,
    loose_flag(is_a) AS is_a,
    loose_flag(is_b) AS is_b,
    loose_flag(is_c) AS is_c,
    loose_flag(is_d) AS is_d,
    loose_flag(is_abc) AS is_abc
)
FROM first_rows
