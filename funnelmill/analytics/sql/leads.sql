-- uses: clean_funnel_corrected
SELECT
    *,
    account_last_touch AS account,
    channel_last_touch AS channel,
    campaign_last_touch AS campaign,
    converted_to_mql AS is_mql,
    converted_to_sal AS is_sal,
    nullif(lower(trim(email, ' ')), '') AS contact,
    last_touch_date::DATE AS day,
    strftime(last_touch_date, '%Y-%m') AS mes_ano
FROM clean_funnel_corrected
JOIN (SELECT id, seq FROM first_rows) USING (id)
