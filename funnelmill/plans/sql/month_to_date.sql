-- uses: days_with_targets
SELECT
    *,
    (sum(leads) OVER so_far)::BIGINT AS leads_mtd,
    (sum(mqls) OVER so_far)::BIGINT AS mqls_mtd,
    (sum(meta_leads) OVER so_far)::BIGINT AS target_days
FROM days_with_targets
WINDOW so_far AS (PARTITION BY mes_ano, account, icp_score, tipo_lead, pais ORDER BY data_referencia)
