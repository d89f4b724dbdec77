-- uses: clean_targets
SELECT
    conta,
    printf('%d-%s', year(data), lpad(mes::VARCHAR, 2, '0')) AS mes_ano,
    perfil AS icp_score,
    sum(if(etapa = 'LEAD', meta, 0))::BIGINT AS meta_leads,
    sum(if(etapa = 'MQL', meta, 0))::BIGINT AS meta_mql,
    sum(if(etapa = 'SAL', meta, 0))::BIGINT AS meta_sal
FROM clean_targets
WHERE canal_mkt = 'Email'
GROUP BY ALL
