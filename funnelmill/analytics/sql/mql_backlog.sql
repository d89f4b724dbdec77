-- uses: leads
WITH mqls AS (
    SELECT account, mql_created_date::DATE AS opens, if(is_sal, sal_created_date::DATE, NULL) AS closes
    FROM leads
    WHERE is_mql AND mql_created_date IS NOT NULL AND (NOT is_sal OR sal_created_date >= mql_created_date)
),
days AS (
    SELECT account, opens AS day FROM mqls
    UNION
    SELECT account, closes FROM mqls WHERE closes IS NOT NULL
)
SELECT
    days.account,
    day AS data_referencia,
    count(*) FILTER (opens = day) AS opened,
    count(*) FILTER (closes = day) AS closed,
    count(*) FILTER (opens <= day AND coalesce(closes > day, true)) AS backlog
FROM days
JOIN mqls ON mqls.account IS NOT DISTINCT FROM days.account
GROUP BY ALL
