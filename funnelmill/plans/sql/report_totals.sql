-- uses: daily_metrics, top_campaigns_all, top_campaigns_hr
SELECT 'daily_metrics' AS report, count(*) AS row_count, coalesce(sum(leads), 0)::BIGINT AS total_leads
FROM daily_metrics
UNION ALL SELECT 'top_campaigns_all', count(*), coalesce(sum(leads), 0)::BIGINT FROM top_campaigns_all
UNION ALL SELECT 'top_campaigns_hr', count(*), coalesce(sum(leads_hr), 0)::BIGINT FROM top_campaigns_hr
