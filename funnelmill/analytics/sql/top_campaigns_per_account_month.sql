-- uses: dated_leads
SELECT
    mes_ano,
    account,
    (row_number() OVER (peers ORDER BY size DESC, mqls DESC, sals DESC, campaign))::INTEGER AS place,
    campaign,
    size AS leads,
    mqls,
    sals,
    leads_hr,
    size / sum(size) OVER peers AS lead_share
FROM (
    SELECT
        mes_ano,
        account,
        campaign,
        count(*) AS size,
        count(*) FILTER (is_mql) AS mqls,
        count(*) FILTER (is_sal) AS sals,
        count(*) FILTER (lead_type = 'HR') AS leads_hr
    FROM dated_leads
    WHERE campaign IS NOT NULL
    GROUP BY ALL
)
WINDOW peers AS (PARTITION BY mes_ano, account)
QUALIFY place <= 5
