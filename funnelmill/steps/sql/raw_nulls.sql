SELECT count(*) - count(COLUMNS(['id', 'email', 'last_touch_date'])) FROM funnel_raw
