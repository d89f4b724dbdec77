-- uses: leads
SELECT step, account, icp_score, campaign, (epoch_us(finish) - epoch_us(start)) / 3600000000 AS hours
FROM (
    SELECT *, 'lead_to_mql' AS step, lead_created_date AS start, mql_created_date AS finish FROM leads WHERE is_mql
    UNION ALL
    SELECT *, 'mql_to_sal', mql_created_date, sal_created_date FROM leads WHERE is_sal
)
WHERE finish >= start
