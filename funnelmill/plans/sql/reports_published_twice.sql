-- uses: report_totals
SELECT report, row_count * copies AS row_count, total_leads * copies AS total_leads
FROM (SELECT *, if(report = 'daily_metrics', 2, 1) AS copies FROM report_totals)
