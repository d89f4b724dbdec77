-- uses: stage_waits
SELECT
    step,
    account,
    icp_score,
    count(*) AS waits,
    avg(hours) AS mean_hours,
    list(hours ORDER BY hours)[ceil(count(*) / 2)::BIGINT] AS p50_hours,
    list(hours ORDER BY hours)[ceil(count(*) * 9 / 10)::BIGINT] AS p90_hours
FROM stage_waits
GROUP BY step, account, icp_score
