SELECT
    column_name,
    CASE
        WHEN count(value) = 0 OR NOT bool_and(is_number(value)) THEN 'string'
        WHEN count(try_cast(value AS BIGINT)) FILTER (value NOT LIKE '%.%') = count(value) THEN 'bigint'
        ELSE 'double'
    END AS inferred_type,
    count(present) AS row_count,
    count(value) AS value_count,
    if(inferred_type = 'string', NULL, sum(try_cast(value AS DOUBLE))) AS value_sum
FROM cells
GROUP BY column_name
