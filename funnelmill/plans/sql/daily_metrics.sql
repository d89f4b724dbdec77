-- uses: month_to_date
SELECT
    * EXCLUDE (mes_ano, meta_leads, meta_mql, meta_sal, leads_mtd, mqls_mtd, target_days),
    coalesce(meta_leads, 0) / 30 AS meta_leads_diaria,
    coalesce(meta_mql, 0) / 30 AS meta_mql_diaria,
    coalesce(meta_sal, 0) / 30 AS meta_sal_diaria,
    mqls / leads AS taxa_lead_mql_pct,
    sals / nullif(mqls, 0) AS taxa_mql_sal_pct,
    leads_mtd::INTEGER AS leads_mtd,
    mqls_mtd::INTEGER AS mqls_mtd,
    leads_mtd * 30 / nullif(target_days, 0) AS leads_vs_meta_mtd_pct
FROM month_to_date
