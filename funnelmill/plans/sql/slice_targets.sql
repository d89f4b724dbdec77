SELECT
    printf('%04d-%02d', year(date_day_first(data)), read_integer(mes)) AS mes_ano,
    conta AS account,
    canal_mkt AS channel,
    perfil AS icp_score,
    etapa AS stage,
    sum(read_integer(meta))::BIGINT AS target
FROM (SELECT DISTINCT * FROM metas_raw)
WHERE conta IS NOT NULL AND canal_mkt IS NOT NULL AND perfil IS NOT NULL
    AND etapa IN ('LEAD', 'MQL', 'SAL')
    AND date_day_first(data) IS NOT NULL
    AND read_integer(mes) BETWEEN 1 AND 12
    AND read_integer(meta) IS NOT NULL
GROUP BY ALL
