-- uses: raw_faults, daily_metrics
SELECT
    months.*,
    (SELECT count(*) FROM clean_rows WHERE strftime(last_touch_date, '%Y-%m') IS NOT DISTINCT FROM mes_ano)
        AS clean_rows,
    coalesce(leads, 0) AS reported_leads,
    reported_leads / nullif(raw_rows - missing_id_rows - duplicate_rows, 0) AS overcount_factor
FROM (
    SELECT
        strftime(touched, '%Y-%m') AS mes_ano,
        count(*) AS raw_rows,
        count(*) FILTER (missing_id) AS missing_id_rows,
        count(*) FILTER (duplicate_id) AS duplicate_rows
    FROM raw_faults
    GROUP BY ALL
) months
LEFT JOIN (
    SELECT strftime(data_referencia, '%Y-%m') AS mes_ano, sum(leads)::BIGINT AS leads FROM daily_metrics GROUP BY ALL
) USING (mes_ano)
