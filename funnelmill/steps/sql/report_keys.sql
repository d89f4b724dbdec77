-- uses: clean_rows
SELECT
    id,
    last_touch_date::DATE AS data_referencia,
    account_last_touch AS account,
    icp_score,
    substring(lead_type, 1, 10) AS tipo_lead,
    country AS pais
FROM clean_rows
