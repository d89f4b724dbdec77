-- uses: first_rows
SELECT * EXCLUDE (seq) REPLACE (
    coalesce(id, 'None') AS id,
    coalesce(email, 'None') AS email,
    date_month_first(created_month) AS created_month,
    local_time(created_date) AS created_date,
    date_month_first(lead_created_month) AS lead_created_month,
    local_time(lead_created_date) AS lead_created_date,
    date_month_first(mql_created_month) AS mql_created_month,
    local_time(mql_created_date) AS mql_created_date,
    date_month_first(sal_created_month) AS sal_created_month,
    local_time(sal_created_date) AS sal_created_date,
    local_time(first_touch_date) AS first_touch_date,
    local_time(last_touch_date) AS last_touch_date,
    coalesce(account_first_touch, 'None') AS account_first_touch,
    coalesce(account_last_touch, 'None') AS account_last_touch,
    coalesce(channel_first_touch, 'None') AS channel_first_touch,
    coalesce(channel_last_touch, 'None') AS channel_last_touch,
    coalesce(campaign_first_touch, 'None') AS campaign_first_touch,
    coalesce(campaign_last_touch, 'None') AS campaign_last_touch,
    coalesce(identifier_first_touch, 'None') AS identifier_first_touch,
    coalesce(identifier_last_touch, 'None') AS identifier_last_touch,
    coalesce(icp_score, 'None') AS icp_score,
    coalesce(lead_channel, 'None') AS lead_channel,
    coalesce(lead_type, 'None') AS lead_type,
    coalesce(country, 'None') AS country,
    read_integer(qty_conversions) AS qty_conversions,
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
