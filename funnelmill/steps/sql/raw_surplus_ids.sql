-- uses: raw_faults
SELECT count(*) FILTER (duplicate_id) AS id FROM raw_faults
