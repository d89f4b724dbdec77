SELECT
    *,
    coalesce(id, '') = '' AS missing_id,
    NOT missing_id AND seq > min(seq) OVER (PARTITION BY id) AS duplicate_id,
    local_time(last_touch_date) AS touched,
    coalesce(icp_score NOT SIMILAR TO '[A-D]', false) AS invalid_grade
FROM funnel_raw
