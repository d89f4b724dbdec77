-- uses: current_rows as funnel_raw, clean_rows
SELECT * FROM clean_rows
