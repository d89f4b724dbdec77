-- uses: newest_export
SELECT * EXCLUDE (seq) FROM newest_export
