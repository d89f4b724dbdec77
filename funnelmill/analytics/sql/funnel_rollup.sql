-- uses: dated_leads
SELECT
    (4 - grouping(mes_ano) - grouping(account) - grouping(icp_score) - grouping(country))::INTEGER AS depth,
    mes_ano,
    account,
    icp_score,
    country AS pais,
    count(*) AS leads,
    count(*) FILTER (is_mql) AS mqls,
    count(*) FILTER (is_sal) AS sals,
    count(DISTINCT email) AS emails_unicos,
    mqls / nullif(count(*), 0) AS mql_rate,
    sals / nullif(mqls, 0) AS sal_rate
FROM dated_leads
GROUP BY ROLLUP (mes_ano, account, icp_score, country)
