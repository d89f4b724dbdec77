-- uses: slice_leads, slice_targets
SELECT
    mes_ano,
    account,
    channel,
    icp_score,
    stage,
    target,
    count(*) OVER slice AS actual,
    id AS reached_by,
    last_touch_date AS reached_at
FROM slice_leads
JOIN slice_targets USING (mes_ano, account, channel, icp_score, stage)
WINDOW slice AS (PARTITION BY mes_ano, account, channel, icp_score, stage)
QUALIFY row_number() OVER (slice ORDER BY last_touch_date, seq) = target
