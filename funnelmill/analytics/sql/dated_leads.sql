-- uses: leads
SELECT * FROM leads WHERE day IS NOT NULL
