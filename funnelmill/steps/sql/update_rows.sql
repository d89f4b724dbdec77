SELECT seq AS position, * FROM funnel_updates
