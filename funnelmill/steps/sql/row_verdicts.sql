-- uses: clean_rows
SELECT id, if(last_touch_date IS NULL OR icp_score NOT SIMILAR TO '[A-D]', 'FAIL', 'PASS') AS validation_status
FROM clean_rows
