-- uses: month_to_date
SELECT data_referencia, account, icp_score, tipo_lead, pais, leads, mqls, leads_mtd, mqls_mtd FROM month_to_date
