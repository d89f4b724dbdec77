SELECT seq, last_touch_date AS text, utc_time(last_touch_date) AS utc_time FROM funnel_raw
