-- uses: leads
SELECT
    campaign,
    count(*) AS leads,
    count(*) FILTER (is_mql) AS mqls,
    mqls / count(*) AS mql_rate,
    sum(grade_rate) AS expected_mqls,
    mqls / nullif(expected_mqls, 0) AS lift
FROM (SELECT *, avg(is_mql::INTEGER) OVER (PARTITION BY icp_score) AS grade_rate FROM leads)
WHERE campaign IS NOT NULL
GROUP BY campaign
