-- uses: clean_funnel_corrected as clean_rows, daily_aggregates, slice_targets
WITH targets AS (
    SELECT
        mes_ano,
        account,
        icp_score,
        max(target) FILTER (stage = 'LEAD') AS lead_target,
        max(target) FILTER (stage = 'MQL') AS mql_target,
        max(target) FILTER (stage = 'SAL') AS sal_target
    FROM slice_targets
    WHERE channel = 'Email'
    GROUP BY ALL
),
days AS (
    SELECT *, strftime(data_referencia, '%Y-%m') AS mes_ano, day(last_day(data_referencia)) AS month_length
    FROM daily_aggregates
)
SELECT
    days.* EXCLUDE (mes_ano, month_length),
    coalesce(lead_target, 0) / month_length AS meta_leads_diaria,
    coalesce(mql_target, 0) / month_length AS meta_mql_diaria,
    coalesce(sal_target, 0) / month_length AS meta_sal_diaria,
    mqls / leads AS taxa_lead_mql_pct,
    sals / nullif(mqls, 0) AS taxa_mql_sal_pct,
    (sum(leads) OVER so_far)::INTEGER AS leads_mtd,
    (sum(mqls) OVER so_far)::INTEGER AS mqls_mtd,
    leads_mtd * month_length / nullif(lead_target * day(data_referencia), 0) AS leads_vs_meta_mtd_pct
FROM days
LEFT JOIN targets USING (mes_ano, account, icp_score)
WINDOW so_far AS (PARTITION BY mes_ano, account, icp_score, tipo_lead, pais ORDER BY data_referencia)
