WITH repeated AS (SELECT * FROM funnel_raw WHERE id <> '' QUALIFY count(*) OVER (PARTITION BY id) > 1),
differing AS (
    SELECT id, name
    FROM repeated UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (seq, id))))
    GROUP BY id, name
    HAVING count(DISTINCT [value]) > 1
),
variants AS (SELECT DISTINCT * EXCLUDE (seq) FROM repeated)
SELECT
    id,
    count(*) AS copies,
    min(seq) AS kept_seq,
    (SELECT count(*) FROM variants WHERE id = repeated.id) AS variants,
    (SELECT coalesce(string_agg(name, ',' ORDER BY name), '') FROM differing WHERE id = repeated.id)
        AS differing_columns,
    coalesce(min(seq) FILTER (strict_flag(converted_to_mql)) > min(seq), false) AS lost_mql,
    coalesce(min(seq) FILTER (strict_flag(converted_to_sal)) > min(seq), false) AS lost_sal
FROM repeated
GROUP BY id
