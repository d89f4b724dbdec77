-- uses: export_leads
SELECT * FROM export_leads
QUALIFY export_date IS NOT DISTINCT FROM max(export_date) OVER (PARTITION BY id)
