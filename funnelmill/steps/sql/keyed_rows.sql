SELECT * FROM funnel_raw WHERE id <> ''
