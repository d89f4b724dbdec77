SELECT
    coalesce(conta, 'None') AS conta,
    coalesce(canal_mkt, 'None') AS canal_mkt,
    coalesce(etapa, 'None') AS etapa,
    coalesce(perfil, 'None') AS perfil,
    read_integer(mes) AS mes,
    read_integer(meta) AS meta,
    date_month_first(data) AS data
FROM (SELECT DISTINCT * FROM metas_raw)
