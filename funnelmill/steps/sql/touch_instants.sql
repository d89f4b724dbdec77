SELECT seq, last_touch_date AS text, utc_time(last_touch_date) AS instant FROM funnel_raw
