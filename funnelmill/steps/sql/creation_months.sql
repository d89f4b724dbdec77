SELECT seq, created_month AS text, date_month_first(created_month) AS created_month FROM funnel_raw
