-- uses: dated_leads
SELECT
    days.account,
    days.day AS data_referencia,
    count(DISTINCT email) FILTER (seen.day = days.day) AS emails_day,
    count(DISTINCT email) FILTER (seen.day >= days.day - 6) AS emails_7d,
    count(DISTINCT email) FILTER (seen.mes_ano = days.mes_ano) AS emails_mtd
FROM (SELECT DISTINCT account, day, mes_ano FROM dated_leads) days
JOIN dated_leads seen
    ON seen.account IS NOT DISTINCT FROM days.account AND seen.day BETWEEN days.day - 31 AND days.day
GROUP BY ALL
