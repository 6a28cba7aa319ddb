WITH listed (table_name, id, copy) AS (
    SELECT 'account_card', cust_acct_appl_id, row_number() OVER (PARTITION BY t) FROM account_card t
    UNION ALL SELECT 'account_details', cust_acct_appl_id, row_number() OVER (PARTITION BY t) FROM account_details t
    UNION ALL SELECT 'account_eligibility', cust_acct_appl_id, row_number() OVER (PARTITION BY t)
        FROM account_eligibility t
    UNION ALL SELECT 'card_txn', cust_acct_appl_id, row_number() OVER (PARTITION BY t) FROM card_txn t
    UNION ALL SELECT 'mobile_wallet', cust_acct_appl_id, row_number() OVER (PARTITION BY t) FROM mobile_wallet t
    UNION ALL SELECT 'account_link', account_number, row_number() OVER (PARTITION BY t) FROM account_link t
    UNION ALL SELECT 'service_case', right(long_account, 16), row_number() OVER (PARTITION BY t) FROM service_case t
    UNION ALL SELECT 'propensity_score', cust_acct_appl_id, row_number() OVER (PARTITION BY t) FROM propensity_score t
    UNION ALL SELECT 'email_event', customer_id, row_number() OVER (PARTITION BY t) FROM email_event t
    UNION ALL SELECT 'contact_history', customer_id, row_number() OVER (PARTITION BY t) FROM contact_history t
    UNION ALL SELECT 'campaign_attribute', customer_id, row_number() OVER (PARTITION BY t) FROM campaign_attribute t
)
SELECT
    table_name,
    count(copy) AS row_count,
    row_count - count(id) AS null_ids,
    count(*) FILTER (contains(id, 'TEST')) AS test_ids,
    count(*) FILTER (NOT contains(id, 'TEST') AND cust_acct_appl_id IS NULL) AS unknown_ids,
    count(*) FILTER (copy > 1) AS repeated_rows,
    null_ids = 0 AND unknown_ids = 0 AND repeated_rows = 0 AS passed
FROM (
    SELECT unnest([
        'account_card', 'account_details', 'account_eligibility', 'card_txn', 'mobile_wallet', 'account_link',
        'service_case', 'propensity_score', 'email_event', 'contact_history', 'campaign_attribute'
    ]) AS table_name
)
LEFT JOIN listed USING (table_name)
LEFT JOIN account_details ON id = cust_acct_appl_id
GROUP BY table_name
