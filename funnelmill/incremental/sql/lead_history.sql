-- uses: export_leads
WITH openings AS (
    SELECT
        id,
        export_date,
        icp_score,
        account_last_touch AS account,
        campaign_last_touch AS campaign,
        strict_flag(converted_to_mql) AS is_mql,
        strict_flag(converted_to_sal) AS is_sal
    FROM export_leads
    QUALIFY (icp_score, account, campaign, is_mql, is_sal) IS DISTINCT FROM
        lag((icp_score, account, campaign, is_mql, is_sal)) OVER (PARTITION BY id ORDER BY export_date NULLS FIRST)
)
SELECT
    id,
    (row_number() OVER in_time)::INTEGER AS version,
    icp_score,
    account,
    campaign,
    is_mql,
    is_sal,
    export_date AS valid_from,
    lead(export_date) OVER in_time AS valid_to
FROM openings
WINDOW in_time AS (PARTITION BY id ORDER BY export_date NULLS FIRST)
