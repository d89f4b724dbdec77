-- uses: delivered_daily_metrics, top_campaigns_all, top_campaigns_hr
SELECT table_name, if(gated AND (SELECT validation_status FROM contract_report) = 'FAIL', 0, size) AS row_count
FROM (
    SELECT 'raw.funnel_raw' AS table_name, false AS gated, count(*) AS size FROM funnel_raw
    UNION ALL SELECT 'raw.metas_raw', false, count(*) FROM metas_raw
    UNION ALL SELECT 'clean.clean_funnel', false, count(*) FROM clean_rows
    UNION ALL SELECT 'clean.clean_metas', false, count(*) FROM clean_targets
    UNION ALL SELECT 'clean.pivot_daily_metrics', true, count(*) FROM monthly_targets
    UNION ALL SELECT 'delivery.daily_metrics', true, count(*) FROM daily_metrics
    UNION ALL SELECT 'delivery.top_campaigns_all', true, count(*) FROM top_campaigns_all
    UNION ALL SELECT 'delivery.top_campaigns_hr', true, count(*) FROM top_campaigns_hr
)
