-- uses: clean_rows
SELECT id, last_touch_date, strftime(last_touch_date, '%H:%M:%S.%f') AS clock FROM clean_rows
