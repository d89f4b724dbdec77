-- uses: clean_rows
SELECT
    last_touch_date::DATE AS data_referencia,
    account_last_touch AS account,
    icp_score,
    substring(lead_type, 1, 10) AS tipo_lead,
    country AS pais,
    count(*)::INTEGER AS leads,
    count(DISTINCT email)::INTEGER AS emails_unicos,
    (count(*) FILTER (converted_to_mql))::INTEGER AS mqls,
    (count(*) FILTER (converted_to_sal))::INTEGER AS sals,
    max(strftime(last_touch_date, '%H:%M:%S.%f')) AS ultimo_horario_conversao
FROM clean_rows
WHERE last_touch_date IS NOT NULL
GROUP BY ALL
