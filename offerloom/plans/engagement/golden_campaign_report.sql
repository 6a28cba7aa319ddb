WITH program_contacts AS (
    FROM contact_history
    WHERE marketing_strategy = 'SpendGet' AND marketing_program = 'Golden23'
        AND sent_dt::DATE BETWEEN '2023-11-01' AND '2023-11-30'
),
actions AS (WITH contact_history AS (FROM program_contacts) FROM {engagement_long}),
members AS (
    SELECT
        * EXCLUDE (campaign_start_date, campaign_end_date),
        subseg AS subsegment,
        try_cast(regexp_extract(campaign_start_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS campaign_start_date,
        try_cast(regexp_extract(campaign_end_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS campaign_end_date
    FROM campaign_attribute
    WHERE campaign_code = 'golden' AND NOT starts_with(customer_id, 'TEST')
)
SELECT
    customer_id, actions.* EXCLUDE (customer_id),
    subsegment, members.offer, crm_product, crm_product_variant, campaign_start_date, campaign_end_date,
    spend_up_to_date, spending_post30days, spending_post60days, spending_post90days,
    spend_or_not_flag, spend_qualified_flag, offer_activated_flag, email_opened_flag, offer_qualified_flag,
    control_group, (event_captured_dt - campaign_start_date)::INTEGER AS days_to_action, threshold_name
FROM members
LEFT JOIN {segment_labels} USING (campaign_code, subsegment)
LEFT JOIN actions USING (customer_id)
WHERE if(table_from IS NULL, control_group = 'Y', event_captured_dt BETWEEN campaign_start_date AND campaign_end_date)
