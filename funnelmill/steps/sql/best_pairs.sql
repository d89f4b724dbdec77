-- uses: campaign_counts
SELECT * FROM campaign_counts
ORDER BY (leads, mqls, sals) DESC, campaign_last_touch, icp_score
LIMIT 5
