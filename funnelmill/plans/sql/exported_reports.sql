-- uses: report_totals
SELECT
    report,
    CASE report
        WHEN 'daily_metrics' THEN
            'data_referencia,account,icp_score,tipo_lead,pais,leads,emails_unicos,mqls,sals,'
            || 'ultimo_horario_conversao,meta_leads_diaria,meta_mql_diaria,meta_sal_diaria,'
            || 'taxa_lead_mql_pct,taxa_mql_sal_pct,leads_mtd,mqls_mtd,leads_vs_meta_mtd_pct'
        WHEN 'top_campaigns_all' THEN 'campaign_last_touch,icp_score,leads,mqls,sals,rank_leads,rank_mqls,rank_sals'
        ELSE 'campaign_last_touch,leads_hr'
    END AS header,
    row_count,
    total_leads
FROM report_totals
