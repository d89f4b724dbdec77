-- uses: daily_metrics, dated_leads
SELECT
    mes_ano,
    nullif(account, 'None') AS account,
    measure,
    coalesce(sum(amount) FILTER (NOT corrected), 0)::BIGINT AS before,
    coalesce(sum(amount) FILTER (corrected), 0)::BIGINT AS after,
    after / nullif(before, 0) AS factor
FROM (
    SELECT false AS corrected, strftime(data_referencia, '%Y-%m') AS mes_ano, account, leads, mqls, sals
    FROM daily_metrics
    UNION ALL
    SELECT true, mes_ano, account, 1, is_mql::INTEGER, is_sal::INTEGER FROM dated_leads
)
UNPIVOT (amount FOR measure IN (leads, mqls, sals))
GROUP BY 1, 2, 3
