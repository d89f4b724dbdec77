-- uses: filed_targets
SELECT
    conta, canal_mkt, mes_ano, perfil,
    sum(if(etapa = 'LEAD', meta, 0))::BIGINT AS meta_leads,
    sum(if(etapa = 'MQL', meta, 0))::BIGINT AS meta_mql,
    sum(if(etapa = 'SAL', meta, 0))::BIGINT AS meta_sal
FROM filed_targets
GROUP BY ALL
