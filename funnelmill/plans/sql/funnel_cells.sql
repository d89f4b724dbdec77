-- One row per value. The extra row that is not present keeps every column listed when the table is empty.
FROM (SELECT true AS present, * EXCLUDE (seq) FROM funnel_raw UNION ALL BY NAME SELECT NULL AS present)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (present))))
