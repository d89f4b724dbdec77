-- uses: daily_aggregates
SELECT data_referencia, account, icp_score, tipo_lead, pais, emails_unicos FROM daily_aggregates
