-- uses: dated_leads
WITH touches AS (FROM dated_leads WHERE contact IS NOT NULL AND campaign IS NOT NULL),
shares AS (
    SELECT touch.campaign, 1 / count(*) OVER (PARTITION BY mql.id) AS share
    FROM touches mql
    JOIN touches touch
        ON touch.contact = mql.contact
        AND touch.last_touch_date BETWEEN mql.last_touch_date - INTERVAL 720 HOUR AND mql.last_touch_date
    WHERE mql.is_mql
)
SELECT
    campaign,
    count(*) AS touches,
    count(*) FILTER (is_mql) AS last_touch_mqls,
    (SELECT coalesce(sum(share), 0) FROM shares WHERE campaign = touches.campaign) AS credited_mqls
FROM touches
GROUP BY campaign
