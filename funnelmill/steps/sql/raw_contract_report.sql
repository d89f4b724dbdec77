-- uses: typed_raw_rows as clean_rows, contract_report
SELECT * FROM contract_report
