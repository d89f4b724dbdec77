SELECT * FROM (FROM funnel_raw UNION ALL BY NAME FROM funnel_updates)
WHERE id <> ''
QUALIFY seq = min(seq) OVER (PARTITION BY export_date, id)
