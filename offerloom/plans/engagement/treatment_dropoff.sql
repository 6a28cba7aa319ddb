WITH contacts AS (FROM contact_history WHERE marketing_strategy = 'SpendGet' AND marketing_program = 'Golden23'),
outcomes AS (
    SELECT DISTINCT
        customer_id, crm_product,
        CASE
            WHEN customer_id IN (SELECT customer_id FROM contacts WHERE strftime(sent_dt, '%Y%m') = '202311')
                THEN 'sent'
            WHEN customer_id IN (SELECT customer_id FROM contacts WHERE strftime(skipped_dt, '%Y%m') = '202311')
                THEN 'skipped'
            WHEN customer_id IN (
                SELECT cust_acct_appl_id FROM account_eligibility WHERE acma_optin = 'I' AND spamhaus_optin = 'I'
            ) THEN 'not_contacted'
            ELSE 'no_optin'
        END AS outcome
    FROM campaign_attribute
    WHERE campaign_code = 'golden' AND control_group = 'N' AND NOT starts_with(customer_id, 'TEST')
)
SELECT crm_product, outcome, count(*) AS members, members / sum(members) OVER (PARTITION BY crm_product) AS share
FROM outcomes
GROUP BY crm_product, outcome
