-- uses: csv_rows
SELECT row_number() OVER (ORDER BY file_no, seq) AS seq, * EXCLUDE (seq, export_date, file_no)
FROM csv_rows
WHERE export_date = (SELECT max(export_date) FROM funnel_csv)
