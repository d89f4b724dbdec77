-- uses: leads
SELECT
    strftime(lead_created_date, '%Y-%m') AS cohort_month,
    icp_score,
    horizon_days,
    count(*) AS leads,
    count(*) FILTER (is_mql AND mql_created_date BETWEEN lead_created_date AND deadline) AS mqls,
    count(*) FILTER (is_sal AND sal_created_date BETWEEN lead_created_date AND deadline) AS sals,
    mqls / count(*) AS mql_rate,
    sals / count(*) AS sal_rate
FROM (
    SELECT *, lead_created_date + to_days(horizon_days) AS deadline
    FROM (SELECT *, unnest([1, 7, 30, 90]) AS horizon_days FROM leads WHERE lead_created_date IS NOT NULL)
)
GROUP BY cohort_month, icp_score, horizon_days
