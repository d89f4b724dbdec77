-- uses: clean_rows, daily_metrics
SELECT *, if(failures > 0, 'FAIL', 'PASS') AS status
FROM (
    SELECT
        'clean_funnel' AS table_name,
        'id' AS column_name,
        'unique' AS test_name,
        count(*) AS checked_rows,
        count(id) - count(DISTINCT id) AS failures
    FROM clean_rows
    UNION ALL
    SELECT 'clean_funnel', 'id', 'not_null', count(*), count(*) - count(id) FROM clean_rows
    UNION ALL
    SELECT 'clean_funnel', 'last_touch_date', 'not_null', count(*), count(*) - count(last_touch_date)
    FROM clean_rows
    UNION ALL
    SELECT 'clean_funnel', 'icp_score', 'accepted_values', count(*), count(*) FILTER (icp_score NOT SIMILAR TO '[A-D]')
    FROM clean_rows
    UNION ALL
    SELECT 'daily_metrics', 'data_referencia', 'not_null', count(*), count(*) - count(data_referencia)
    FROM daily_metrics
)
