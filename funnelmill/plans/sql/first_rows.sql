SELECT * FROM funnel_raw
WHERE id <> ''
QUALIFY seq = min(seq) OVER (PARTITION BY id)
