SELECT seq, campaign_last_touch AS text, coalesce(campaign_last_touch, 'None') AS campaign_last_touch
FROM funnel_raw
