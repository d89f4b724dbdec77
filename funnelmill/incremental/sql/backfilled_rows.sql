-- uses: current_rows
SELECT * FROM current_rows
WHERE strftime(local_time(last_touch_date), '%Y-%m') = '2024-02'
UNION ALL
SELECT * FROM export_leads
WHERE export_date IS NULL AND strftime(local_time(last_touch_date), '%Y-%m') <> '2024-02'
