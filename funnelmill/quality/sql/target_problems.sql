WITH targets AS (SELECT *, count(*) AS copies FROM metas_raw GROUP BY ALL),
checked AS (
    SELECT
        *,
        copies > 1 AS repeated_row,
        coalesce(conta, '') = '' OR coalesce(canal_mkt, '') = '' AS missing_key,
        coalesce(etapa, '') NOT IN ('LEAD', 'MQL', 'SAL') AS unknown_stage,
        coalesce(perfil, '') NOT SIMILAR TO '[A-D]' AS invalid_grade,
        coalesce(read_integer(mes), 0) NOT BETWEEN 1 AND 12 AS bad_month,
        coalesce(read_integer(meta), -1) < 0 AS bad_target,
        date_day_first(data) IS NULL AS bad_date,
        read_integer(mes) <> month(date_day_first(data)) AS month_mismatch,
        count(*) OVER (PARTITION BY conta, canal_mkt, etapa, perfil, mes, data) > 1 AS several_targets
    FROM targets
)
SELECT conta, canal_mkt, etapa, perfil, mes, meta, data, problem, copies
FROM checked
UNPIVOT (found FOR problem IN (COLUMNS(* EXCLUDE (conta, canal_mkt, etapa, perfil, mes, meta, data, copies))))
WHERE found
