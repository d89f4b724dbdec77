-- uses: csv_rows
SELECT * EXCLUDE (seq, export_date, file_no) FROM csv_rows
