-- uses: touch_days
SELECT id, day, year(day)::INTEGER AS year, month(day)::INTEGER AS month, strftime(day, '%Y-%m') AS mes_ano
FROM touch_days
