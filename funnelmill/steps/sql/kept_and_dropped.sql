-- uses: first_rows, raw_surplus_ids
SELECT count(*) AS clean_rows, (FROM raw_surplus_ids) AS dropped_copies FROM first_rows
