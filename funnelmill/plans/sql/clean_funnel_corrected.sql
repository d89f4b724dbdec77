-- uses: first_rows
SELECT * EXCLUDE (seq) REPLACE (
    date_day_first(created_month) AS created_month,
    local_time(created_date) AS created_date,
    date_day_first(lead_created_month) AS lead_created_month,
    local_time(lead_created_date) AS lead_created_date,
    date_day_first(mql_created_month) AS mql_created_month,
    local_time(mql_created_date) AS mql_created_date,
    date_day_first(sal_created_month) AS sal_created_month,
    local_time(sal_created_date) AS sal_created_date,
    local_time(first_touch_date) AS first_touch_date,
    local_time(last_touch_date) AS last_touch_date,
    read_integer(qty_conversions) AS qty_conversions,
    strict_flag(is_new_lead) AS is_new_lead,
    strict_flag(converted_to_mql) AS converted_to_mql,
    strict_flag(is_blank_mql) AS is_blank_mql,
    strict_flag(converted_to_sal) AS converted_to_sal,
    strict_flag(is_a) AS is_a,
    strict_flag(is_b) AS is_b,
    strict_flag(is_c) AS is_c,
    strict_flag(is_d) AS is_d,
    strict_flag(is_abc) AS is_abc
)
FROM first_rows
