-- uses: csv_rows
WITH exports AS (
    SELECT export_date AS later, lag(export_date) OVER (ORDER BY export_date) AS earlier
    FROM (SELECT DISTINCT export_date FROM funnel_csv)
    QUALIFY earlier IS NOT NULL
),
cells AS (
    FROM (
        SELECT * EXCLUDE (seq, file_no) FROM csv_rows
        WHERE id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY export_date, id ORDER BY file_no, seq) = 1
    )
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (export_date, id))))
)
SELECT
    later AS export_date,
    id,
    CASE WHEN count(old.earlier) = 0 THEN 'added' WHEN count(new.earlier) = 0 THEN 'removed' ELSE 'changed' END
        AS change_type,
    if(change_type = 'changed', string_agg(name, ',' ORDER BY name), NULL) AS changed_columns
FROM (FROM cells JOIN exports ON export_date = earlier) old
FULL JOIN (FROM cells JOIN exports ON export_date = later) new USING (later, id, name)
WHERE old.earlier IS NULL OR new.earlier IS NULL OR old.value IS DISTINCT FROM new.value
GROUP BY later, id
