-- uses: clean_rows
SELECT id, lead_type, campaign_last_touch FROM clean_rows WHERE lead_type = 'HR'
