SELECT * REPLACE (local_time(last_touch_date) AS last_touch_date) FROM funnel_raw
