-- uses: dated_leads
SELECT * FROM (
    SELECT *, 'LEAD' AS stage FROM dated_leads
    UNION ALL SELECT *, 'MQL' FROM dated_leads WHERE is_mql
    UNION ALL SELECT *, 'SAL' FROM dated_leads WHERE is_sal
)
WHERE account IS NOT NULL AND channel IS NOT NULL AND icp_score IS NOT NULL
