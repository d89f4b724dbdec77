SELECT 'raw' AS layer, 'funnel_raw' AS table_name, 34 AS column_count, count(*) AS row_count FROM funnel_raw
UNION ALL SELECT 'raw', 'metas_raw', 7, count(*) FROM metas_raw
UNION ALL SELECT 'clean', 'clean_funnel', 34, 0
UNION ALL SELECT 'clean', 'clean_metas', 7, 0
UNION ALL SELECT 'delivery', 'daily_metrics', 18, 0
UNION ALL SELECT 'delivery', 'top_campaigns_all', 8, 0
UNION ALL SELECT 'delivery', 'top_campaigns_hr', 2, 0
