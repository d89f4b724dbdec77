SELECT
    export_date,
    count(*) AS row_count,
    count(*) FILTER (is_lead) AS leads,
    count(*) FILTER (is_lead AND email IS NULL) AS null_email_count,
    count(*) FILTER (is_lead AND utc_time(last_touch_date) IS NULL) AS null_last_touch_date_count,
    count(*) FILTER (is_lead AND icp_score NOT SIMILAR TO '[A-D]') AS invalid_icp_score_count,
    if(leads = 0 OR null_email_count + null_last_touch_date_count + invalid_icp_score_count > 0, 'FAIL', 'PASS')
        AS validation_status
FROM (SELECT *, id <> '' AND seq = min(seq) OVER (PARTITION BY export_date, id) AS is_lead FROM funnel_updates)
GROUP BY export_date
