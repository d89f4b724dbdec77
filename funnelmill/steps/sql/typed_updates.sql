-- uses: update_rows as first_rows, clean_rows
SELECT * RENAME (position AS seq) FROM clean_rows
