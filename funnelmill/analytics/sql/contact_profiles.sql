-- uses: dated_leads
SELECT
    contact,
    count(*) AS leads,
    count(DISTINCT campaign) AS campaigns,
    min(last_touch_date) AS first_seen,
    max(last_touch_date) AS last_seen,
    first(campaign ORDER BY last_touch_date, seq) AS first_campaign,
    last(campaign ORDER BY last_touch_date, seq) AS last_campaign,
    last(icp_score ORDER BY last_touch_date, seq) FILTER (icp_score SIMILAR TO '[A-D]') AS icp_score,
    max(CASE WHEN is_sal THEN 'SAL' WHEN is_mql THEN 'MQL' ELSE 'LEAD' END) AS best_stage
FROM dated_leads
WHERE contact IS NOT NULL
GROUP BY contact
