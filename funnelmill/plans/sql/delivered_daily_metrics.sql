-- uses: newest_export as funnel_raw, landed_targets as metas_raw, contract_report, daily_metrics
SELECT * FROM daily_metrics
WHERE (SELECT validation_status FROM contract_report) = 'PASS'
