-- uses: funnel_cells
SELECT
    column_name,
    count(present) - count(value) AS null_count,
    count(*) FILTER (value = '') AS empty_count,
    count(DISTINCT value) AS distinct_count,
    max(length(value))::INTEGER AS max_length,
    count(value) FILTER (
        CASE
            WHEN ends_with(column_name, '_date') THEN utc_time(value) IS NULL
            WHEN ends_with(column_name, '_month') THEN date_month_first(value) IS NULL
            WHEN column_name = 'qty_conversions' THEN read_integer(value) IS NULL
            WHEN column_name SIMILAR TO '(is|converted_to)_.*' THEN strict_flag(value) <> loose_flag(value)
        END
    ) AS unreadable_count
FROM funnel_cells
GROUP BY column_name
