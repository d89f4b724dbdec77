SELECT seq, last_touch_date AS text, local_time(last_touch_date) AS last_touch_date FROM funnel_raw
