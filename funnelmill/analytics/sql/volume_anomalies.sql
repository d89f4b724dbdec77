-- uses: dated_leads
WITH daily AS (SELECT account, day, count(*) AS size FROM dated_leads GROUP BY ALL)
SELECT
    days.account,
    days.day AS data_referencia,
    coalesce(max(size) FILTER (daily.day = days.day), 0) AS leads,
    median(size) FILTER (daily.day < days.day) AS baseline,
    leads / baseline AS ratio,
    CASE WHEN ratio >= 2 THEN 'spike' WHEN ratio <= 0.5 THEN 'drop' ELSE 'normal' END AS status
FROM (SELECT account, day + 7 AS day FROM daily) days
JOIN daily ON daily.account IS NOT DISTINCT FROM days.account AND days.day - daily.day IN (0, 7, 14, 21, 28)
WHERE days.day <= (SELECT max(day) FROM daily)
GROUP BY days.account, days.day
HAVING count(*) FILTER (daily.day < days.day) = 4
