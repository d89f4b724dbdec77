-- uses: campaign_ranks
SELECT campaign_last_touch, icp_score, COLUMNS('^rank_')::BIGINT FROM campaign_ranks
