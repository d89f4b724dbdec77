-- uses: slice_leads, slice_targets
SELECT
    mes_ano,
    account,
    channel,
    icp_score,
    stage,
    count(id) AS actual,
    target,
    actual / nullif(target, 0) AS attainment,
    CASE WHEN actual >= target THEN 'met' WHEN actual < target THEN 'missed' ELSE 'no_target' END AS status
FROM slice_leads
FULL JOIN slice_targets USING (mes_ano, account, channel, icp_score, stage)
GROUP BY mes_ano, account, channel, icp_score, stage, target
