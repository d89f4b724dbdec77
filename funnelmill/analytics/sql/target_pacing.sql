-- uses: dated_leads, slice_targets
SELECT
    data_referencia,
    account,
    channel,
    icp_score,
    target,
    count(*) FILTER (day = data_referencia) AS leads,
    count(*) FILTER (day <= data_referencia) AS leads_mtd,
    target * d / n AS budget_mtd,
    leads_mtd * n / d AS projected_leads,
    greatest(target - leads_mtd, 0) / nullif(n - d, 0) AS needed_per_day
FROM (
    SELECT *, (mes_ano || '-' || d)::DATE AS data_referencia
    FROM (
        SELECT *, day(last_day((mes_ano || '-01')::DATE)) AS n, unnest(generate_series(1, n)) AS d
        FROM slice_targets
        WHERE stage = 'LEAD' AND target > 0
    )
)
LEFT JOIN dated_leads USING (mes_ano, account, channel, icp_score)
GROUP BY data_referencia, account, channel, icp_score, target, d, n
