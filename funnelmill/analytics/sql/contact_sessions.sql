-- uses: dated_leads
WITH marked AS (
    SELECT
        *,
        last_touch_date > lag(last_touch_date) OVER (PARTITION BY contact ORDER BY last_touch_date, seq)
            + INTERVAL 72 HOUR AS opens
    FROM dated_leads
    WHERE contact IS NOT NULL
)
SELECT
    contact,
    min(last_touch_date) AS session_start,
    max(last_touch_date) AS session_end,
    count(*) AS leads,
    count(*) FILTER (is_mql) AS mqls
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY contact ORDER BY last_touch_date, seq) AS number
    FROM marked
)
GROUP BY contact, number
