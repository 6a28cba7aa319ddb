WITH states AS (
    SELECT
        run_date, a.cust_acct_appl_id,
        max(if(crm_tran_type IN ('SCH', 'RF', 'CASH'), 'Y', 'N')) AS card_used_flag,
        max(if(crm_tran_type = 'SCH', 'Y', 'N')) AS scheme_purchase_flag,
        max(if(crm_tran_type = 'PAYMENT', 'Y', 'N')) AS pay_statement_flag
    FROM (SELECT *, unnest([DATE '2024-05-31', DATE '2024-06-30']) AS run_date FROM {onboarding_accounts}) a
    LEFT JOIN card_txn t ON t.cust_acct_appl_id = a.cust_acct_appl_id AND load_dt::DATE <= run_date
    WHERE open_dt <= run_date
    GROUP BY ALL
),
earlier AS (SELECT * EXCLUDE (run_date) FROM states WHERE run_date = '2024-05-31')
SELECT
    cust_acct_appl_id,
    if(cust_acct_appl_id IN (SELECT cust_acct_appl_id FROM earlier), 'update', 'insert') AS change_type,
    card_used_flag, scheme_purchase_flag, pay_statement_flag
FROM (SELECT * EXCLUDE (run_date) FROM states WHERE run_date = '2024-06-30' EXCEPT FROM earlier)
