-- uses: days_with_targets
SELECT
    data_referencia, account, icp_score, tipo_lead, pais, meta_leads, meta_mql, meta_sal,
    coalesce(COLUMNS('^meta_.*'), 0) / 30 AS '\0_diaria'
FROM days_with_targets
