-- uses: daily_aggregates
SELECT data_referencia, account, icp_score, tipo_lead, pais, leads FROM daily_aggregates
