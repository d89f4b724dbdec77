-- uses: backfilled_rows as first_rows, daily_metrics_corrected
SELECT * FROM daily_metrics_corrected
