-- uses: leads
SELECT
    name AS campaign,
    count(*) FILTER (campaign_first_touch = name) AS first_leads,
    count(*) FILTER (campaign_first_touch = name AND is_mql) AS first_mqls,
    count(*) FILTER (campaign_first_touch = name AND is_sal) AS first_sals,
    count(*) FILTER (campaign_last_touch = name) AS last_leads,
    count(*) FILTER (campaign_last_touch = name AND is_mql) AS last_mqls,
    count(*) FILTER (campaign_last_touch = name AND is_sal) AS last_sals,
    count(*) FILTER (campaign_first_touch = campaign_last_touch) AS both_leads
FROM (SELECT *, unnest(list_distinct([campaign_first_touch, campaign_last_touch])) AS name FROM leads)
GROUP BY name
