-- uses: campaign_counts
SELECT
    * REPLACE (leads::INTEGER AS leads, mqls::INTEGER AS mqls, sals::INTEGER AS sals),
    (rank() OVER (ORDER BY leads DESC))::INTEGER AS rank_leads,
    (rank() OVER (ORDER BY mqls DESC))::INTEGER AS rank_mqls,
    (rank() OVER (ORDER BY sals DESC))::INTEGER AS rank_sals
FROM campaign_counts
