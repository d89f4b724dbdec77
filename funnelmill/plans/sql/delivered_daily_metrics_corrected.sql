-- uses: newest_export as funnel_raw, landed_targets as metas_raw, daily_metrics_corrected
SELECT * FROM daily_metrics_corrected
WHERE NOT EXISTS (
    FROM clean_rows WHERE email IS NULL OR last_touch_date IS NULL OR icp_score NOT SIMILAR TO '[A-D]'
)
