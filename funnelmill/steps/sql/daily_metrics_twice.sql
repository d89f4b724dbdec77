-- uses: daily_metrics
FROM daily_metrics UNION ALL FROM daily_metrics
