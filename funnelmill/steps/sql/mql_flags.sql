SELECT
    seq,
    converted_to_mql AS text,
    loose_flag(converted_to_mql) AS converted_to_mql,
    strict_flag(converted_to_mql) AS strictly
FROM funnel_raw
