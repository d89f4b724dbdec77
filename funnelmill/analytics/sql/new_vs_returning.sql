-- uses: dated_leads
WITH active AS (
    SELECT DISTINCT account, contact, mes_ano, year(day) * 12 + month(day) AS number
    FROM dated_leads
    WHERE contact IS NOT NULL
),
standing AS (
    SELECT
        months.account,
        months.mes_ano,
        contact,
        bool_or(active.number = months.number) AS this_month,
        bool_or(active.number = months.number - 1) AS last_month,
        bool_or(active.number < months.number) AS ever_before
    FROM (SELECT DISTINCT account, mes_ano, number FROM active) months
    JOIN active ON active.account IS NOT DISTINCT FROM months.account
    GROUP BY ALL
)
SELECT
    account,
    mes_ano,
    count(*) FILTER (this_month) AS active_contacts,
    count(*) FILTER (this_month AND NOT ever_before) AS new_contacts,
    count(*) FILTER (this_month AND last_month) AS retained_contacts,
    count(*) FILTER (this_month AND ever_before AND NOT last_month) AS reactivated_contacts,
    count(*) FILTER (last_month AND NOT this_month) AS lapsed_contacts
FROM standing
GROUP BY ALL
