-- uses: clean_funnel_corrected as leads
SELECT 'sal_is_mql' AS rule_name, count(*) AS checked, count(*) FILTER (NOT converted_to_mql) AS violations
FROM leads WHERE converted_to_sal
UNION ALL
SELECT 'mql_has_date', count(*), count(*) - count(mql_created_date) FROM leads WHERE converted_to_mql
UNION ALL
SELECT 'sal_has_date', count(*), count(*) - count(sal_created_date) FROM leads WHERE converted_to_sal
UNION ALL
SELECT 'touch_order', count(*), count(*) FILTER (first_touch_date > last_touch_date)
FROM leads WHERE first_touch_date IS NOT NULL AND last_touch_date IS NOT NULL
UNION ALL
SELECT 'stage_order', count(*), count(*) FILTER (mql_created_date > sal_created_date)
FROM leads WHERE mql_created_date IS NOT NULL AND sal_created_date IS NOT NULL
UNION ALL
SELECT 'grade_flags', count(*), count(*) FILTER (
    concat(if(is_a, 'A', ''), if(is_b, 'B', ''), if(is_c, 'C', ''), if(is_d, 'D', '')) <> icp_score
    OR is_abc = (icp_score = 'D')
)
FROM leads WHERE icp_score SIMILAR TO '[A-D]'
UNION ALL
SELECT 'month_matches', count(*), count(*) FILTER (last_day(created_month) <> last_day(created_date))
FROM leads WHERE created_month IS NOT NULL AND created_date IS NOT NULL
