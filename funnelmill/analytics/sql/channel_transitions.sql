-- uses: leads
SELECT
    channel_first_touch,
    channel_last_touch,
    count(*) AS leads,
    count(*) FILTER (is_mql) AS mqls,
    count(*) FILTER (is_sal) AS sals,
    count(*) / sum(count(*)) OVER (PARTITION BY channel_first_touch) AS share_of_first,
    mqls / count(*) AS mql_rate
FROM leads
GROUP BY channel_first_touch, channel_last_touch
