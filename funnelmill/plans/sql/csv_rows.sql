-- uses: csv_records
SELECT
    seq,
    export_date,
    file_no,
    fields[list_position(names, 'id')] AS id,
    fields[list_position(names, 'email')] AS email,
    fields[list_position(names, 'created_month')] AS created_month,
    fields[list_position(names, 'created_date')] AS created_date,
    fields[list_position(names, 'lead_created_month')] AS lead_created_month,
    fields[list_position(names, 'lead_created_date')] AS lead_created_date,
    fields[list_position(names, 'mql_created_month')] AS mql_created_month,
    fields[list_position(names, 'mql_created_date')] AS mql_created_date,
    fields[list_position(names, 'sal_created_month')] AS sal_created_month,
    fields[list_position(names, 'sal_created_date')] AS sal_created_date,
    fields[list_position(names, 'first_touch_date')] AS first_touch_date,
    fields[list_position(names, 'last_touch_date')] AS last_touch_date,
    fields[list_position(names, 'account_first_touch')] AS account_first_touch,
    fields[list_position(names, 'account_last_touch')] AS account_last_touch,
    fields[list_position(names, 'channel_first_touch')] AS channel_first_touch,
    fields[list_position(names, 'channel_last_touch')] AS channel_last_touch,
    fields[list_position(names, 'campaign_first_touch')] AS campaign_first_touch,
    fields[list_position(names, 'campaign_last_touch')] AS campaign_last_touch,
    fields[list_position(names, 'identifier_first_touch')] AS identifier_first_touch,
    fields[list_position(names, 'identifier_last_touch')] AS identifier_last_touch,
    fields[list_position(names, 'icp_score')] AS icp_score,
    fields[list_position(names, 'lead_channel')] AS lead_channel,
    fields[list_position(names, 'lead_type')] AS lead_type,
    fields[list_position(names, 'country')] AS country,
    fields[list_position(names, 'qty_conversions')] AS qty_conversions,
    fields[list_position(names, 'is_new_lead')] AS is_new_lead,
    fields[list_position(names, 'converted_to_mql')] AS converted_to_mql,
    fields[list_position(names, 'is_blank_mql')] AS is_blank_mql,
    fields[list_position(names, 'converted_to_sal')] AS converted_to_sal,
    fields[list_position(names, 'is_a')] AS is_a,
    fields[list_position(names, 'is_b')] AS is_b,
    fields[list_position(names, 'is_c')] AS is_c,
    fields[list_position(names, 'is_d')] AS is_d,
    fields[list_position(names, 'is_abc')] AS is_abc
FROM csv_records
WHERE archive = 'funnel' AND NOT blank AND len(fields) <= len(names)
