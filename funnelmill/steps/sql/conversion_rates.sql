-- uses: daily_aggregates
SELECT
    data_referencia, account, icp_score, tipo_lead, pais, leads, mqls, sals,
    mqls / leads AS taxa_lead_mql_pct,
    sals / nullif(mqls, 0) AS taxa_mql_sal_pct
FROM daily_aggregates
