SELECT DISTINCT * FROM metas_raw
