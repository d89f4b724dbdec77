-- uses: clean_rows
SELECT id, last_touch_date, last_touch_date::DATE AS day FROM clean_rows
