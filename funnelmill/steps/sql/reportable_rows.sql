-- uses: reported_columns
SELECT * FROM reported_columns WHERE last_touch_date IS NOT NULL
