SELECT
    * EXCLUDE (record),
    record = '' AS blank,
    list_transform(
        regexp_extract_all(header || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda f: if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
    ) AS names,
    list_transform(
        list_transform(
            regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
            lambda f: if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
        ),
        lambda v: if(
            v IN (
                '', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None',
                'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
            ),
            NULL,
            v
        )
    ) AS fields
FROM (
    SELECT
        * EXCLUDE (csv_header, csv_record),
        regexp_replace(csv_header, '\r$', '') AS header,
        regexp_replace(csv_record, '\r$', '') AS record
    FROM (
        SELECT 'funnel' AS archive, * FROM funnel_csv
        UNION ALL BY NAME
        SELECT 'targets' AS archive, * FROM metas_csv
    )
)
