-- uses: csv_rows, landed_targets as metas_raw, monthly_targets
WITH leads AS (
    SELECT
        export_date,
        strftime(local_time(last_touch_date), '%Y-%m') AS mes_ano,
        coalesce(icp_score, 'None') AS icp_score,
        coalesce(campaign_last_touch, 'None') AS campaign,
        lead_type
    FROM csv_rows
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY export_date, id ORDER BY file_no, seq) = 1
),
matches AS (SELECT mes_ano, icp_score, count(*) AS copies FROM monthly_targets GROUP BY ALL),
report_groups AS (
    SELECT DISTINCT
        export_date,
        local_time(last_touch_date)::DATE AS day,
        strftime(day, '%Y-%m') AS mes_ano,
        coalesce(icp_score, 'None') AS icp_score,
        coalesce(account_last_touch, 'None') AS account,
        substring(coalesce(lead_type, 'None'), 1, 10) AS tipo_lead,
        coalesce(country, 'None') AS pais
    FROM csv_rows
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY export_date, id ORDER BY file_no, seq) = 1
),
runs AS (
    SELECT
        export_date AS run_date,
        NOT EXISTS (
            FROM leads WHERE export_date = e.export_date AND (mes_ano IS NULL OR icp_score NOT SIMILAR TO '[A-D]')
        ) AS passed,
        (SELECT count(*) FROM csv_rows WHERE export_date = e.export_date) AS raw_rows,
        (SELECT count(*) FROM leads WHERE export_date = e.export_date) AS clean_rows,
        (
            SELECT coalesce(sum(coalesce(copies, 1)), 0)
            FROM report_groups LEFT JOIN matches USING (mes_ano, icp_score)
            WHERE export_date = e.export_date
        ) AS appended,
        (
            SELECT coalesce(list_sum(max(size, 5)), 0)
            FROM (SELECT count(*) AS size FROM leads WHERE export_date = e.export_date GROUP BY campaign, icp_score)
        ) AS top_leads,
        (
            SELECT coalesce(list_sum(max(size, 5)), 0)
            FROM (
                SELECT count(*) AS size FROM leads
                WHERE export_date = e.export_date AND lead_type = 'HR'
                GROUP BY campaign
            )
        ) AS top_hr_leads
    FROM (SELECT DISTINCT export_date FROM funnel_csv) e
)
SELECT
    run_date AS export_date,
    if(passed, 'PASS', 'FAIL') AS validation_status,
    raw_rows,
    clean_rows,
    coalesce(sum(appended) FILTER (passed) OVER so_far, 0)::BIGINT AS daily_rows,
    coalesce(arg_max(top_leads, run_date) FILTER (passed) OVER so_far, 0)::BIGINT AS top_leads,
    coalesce(arg_max(top_hr_leads, run_date) FILTER (passed) OVER so_far, 0)::BIGINT AS top_hr_leads
FROM runs
WINDOW so_far AS (ORDER BY run_date)
