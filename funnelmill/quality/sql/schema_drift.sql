-- uses: csv_records
WITH layout AS (
    SELECT [
        'id', 'email', 'created_month', 'created_date', 'lead_created_month', 'lead_created_date',
        'mql_created_month', 'mql_created_date', 'sal_created_month', 'sal_created_date',
        'first_touch_date', 'last_touch_date', 'account_first_touch', 'account_last_touch',
        'channel_first_touch', 'channel_last_touch', 'campaign_first_touch', 'campaign_last_touch',
        'identifier_first_touch', 'identifier_last_touch', 'icp_score', 'lead_channel', 'lead_type',
        'country', 'qty_conversions', 'is_new_lead', 'converted_to_mql', 'is_blank_mql',
        'converted_to_sal', 'is_a', 'is_b', 'is_c', 'is_d', 'is_abc'
    ] AS expected
)
SELECT
    export_date,
    header,
    coalesce(array_to_string(list_sort([n FOR n IN expected IF NOT list_contains(names, n)]), ','), '')
        AS missing_columns,
    coalesce(array_to_string(list_sort([n FOR n IN names IF NOT list_contains(expected, n)]), ','), '')
        AS unknown_columns,
    [n FOR n IN names IF list_contains(expected, n)] <> [n FOR n IN expected IF list_contains(names, n)]
        AS reordered,
    count(DISTINCT file_no) AS file_count,
    count(*) AS record_count,
    count(*) FILTER (blank) AS blank_records,
    count(*) FILTER (NOT blank AND len(fields) < len(names)) AS short_records,
    count(*) FILTER (NOT blank AND len(fields) > len(names)) AS long_records
FROM (SELECT *, (FROM layout) AS expected FROM csv_records WHERE archive = 'funnel')
GROUP BY export_date, header, names, expected
