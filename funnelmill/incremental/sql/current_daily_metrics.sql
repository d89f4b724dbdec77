-- uses: current_rows as funnel_raw, daily_metrics_corrected
SELECT * FROM daily_metrics_corrected
