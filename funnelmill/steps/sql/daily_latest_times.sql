-- uses: daily_aggregates
SELECT data_referencia, account, icp_score, tipo_lead, pais, ultimo_horario_conversao FROM daily_aggregates
