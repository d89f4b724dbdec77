-- uses: clean_rows
SELECT
    campaign_last_touch,
    icp_score,
    count(*) AS leads,
    count(*) FILTER (converted_to_mql) AS mqls,
    count(*) FILTER (converted_to_sal) AS sals
FROM clean_rows
WHERE campaign_last_touch IS NOT NULL
GROUP BY ALL
