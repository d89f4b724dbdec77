SELECT count(*) FILTER (icp_score NOT SIMILAR TO '[A-D]') AS icp_score FROM funnel_raw
