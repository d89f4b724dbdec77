-- uses: clean_rows
SELECT id, lead_type, substring(lead_type, 1, 10) AS tipo_lead FROM clean_rows
