SELECT * FROM funnel_raw
