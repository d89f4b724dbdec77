-- uses: month_to_date
SELECT data_referencia, account, icp_score, tipo_lead, pais, meta_leads, coalesce(target_days, 0) / 30 AS budget_mtd
FROM month_to_date
