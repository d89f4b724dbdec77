-- uses: clean_targets
SELECT *, printf('%d-%s', year(data), lpad(mes::VARCHAR, 2, '0')) AS mes_ano FROM clean_targets
