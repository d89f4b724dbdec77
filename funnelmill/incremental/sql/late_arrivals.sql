-- uses: export_leads
SELECT
    export_date,
    if(restated, 'restated', 'new') AS kind,
    CASE
        WHEN day IS NULL THEN 'undated'
        WHEN export_date - day < 0 THEN 'future'
        WHEN export_date - day IN (0, 1) THEN 'on_time'
        WHEN export_date - day BETWEEN 2 AND 7 THEN 'week'
        WHEN export_date - day BETWEEN 8 AND 31 THEN 'month'
        ELSE 'older'
    END AS delay_band,
    count(*) AS leads,
    count(DISTINCT day) AS days_touched,
    max(export_date - day)::INTEGER AS max_delay_days
FROM (
    SELECT
        export_date,
        local_time(last_touch_date)::DATE AS day,
        EXISTS (
            FROM export_leads earlier
            WHERE earlier.id = this.id AND coalesce(earlier.export_date < this.export_date, true)
        ) AS restated
    FROM export_leads this
    WHERE export_date IS NOT NULL
)
GROUP BY ALL
