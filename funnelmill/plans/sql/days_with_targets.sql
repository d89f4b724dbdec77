-- uses: daily_aggregates, monthly_targets
SELECT days.*, meta_leads, meta_mql, meta_sal
FROM (SELECT *, strftime(data_referencia, '%Y-%m') AS mes_ano FROM daily_aggregates) days
LEFT JOIN monthly_targets USING (mes_ano, icp_score)
