-- uses: csv_records
SELECT
    fields[list_position(names, 'conta')] AS conta,
    fields[list_position(names, 'canal_mkt')] AS canal_mkt,
    fields[list_position(names, 'etapa')] AS etapa,
    fields[list_position(names, 'perfil')] AS perfil,
    fields[list_position(names, 'mes')] AS mes,
    fields[list_position(names, 'meta')] AS meta,
    fields[list_position(names, 'data')] AS data
FROM csv_records
WHERE archive = 'targets' AND NOT blank AND len(fields) <= len(names)
