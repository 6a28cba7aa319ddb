WITH accounts AS (
    SELECT DISTINCT ON (cust_acct_appl_id)
        cust_acct_appl_id, open_dt, days_on_book,
        if(days_on_book <= 60, 'Y', 'N') AS current_program,
        crm_product, crm_product_variant, originating_merchant, application_channel, task_done,
        if(control_group = 'N', 'Treatment', 'Control') AS control_group
    FROM {onboarding_audience}
),
events (id, kind, system, moment, amount) AS (
    SELECT cust_acct_appl_id, 'ledger ' || crm_tran_type, NULL, trandate, crm_amt_net FROM card_txn
    UNION ALL SELECT cust_acct_appl_id, 'activation', NULL, crm_card_activation_dt, NULL FROM account_card
    UNION ALL SELECT account_number, 'link', NULL, event_date, NULL FROM account_link WHERE linking_type = 'LINKED'
    UNION ALL SELECT cust_acct_appl_id, 'wallet', source_system, provision_date, NULL
        FROM mobile_wallet WHERE active_status = 'Y'
    UNION ALL SELECT right(long_account, 16), 'statement', source_system, create_dt, NULL
        FROM service_case WHERE action_code = 'SCPR'
),
firsts AS (
    SELECT
        id, kind,
        min(moment)::DATE AS dt,
        (dt - open_dt)::INTEGER AS days,
        sum(amount)::DECIMAL(28, 2) AS total,
        count(*) AS n
    FROM events
    JOIN accounts ON id = cust_acct_appl_id
    GROUP BY id, kind, system, open_dt
)
SELECT
    accounts.*,
    l.dt AS link_dt, l.days AS link_day,
    w.dt AS mobile_provision_dt, w.days AS mobile_provision_day,
    a.dt AS activation_dt, a.days AS activation_day,
    p.dt AS first_sch_dt, p.days AS sch_day, p.total AS amount_sch, p.n AS freq_sch,
    f.dt AS first_rf_dt, f.days AS rf_day, f.total AS amount_rf, f.n AS freq_rf,
    r.dt AS first_repay_dt, r.days AS repay_day,
    s.dt AS stmt_dt, s.days AS stmt_day
FROM accounts
LEFT JOIN firsts l ON l.id = cust_acct_appl_id AND l.kind = 'link'
LEFT JOIN firsts w ON w.id = cust_acct_appl_id AND w.kind = 'wallet'
LEFT JOIN firsts a ON a.id = cust_acct_appl_id AND a.kind = 'activation'
LEFT JOIN firsts p ON p.id = cust_acct_appl_id AND p.kind = 'ledger SCH'
LEFT JOIN firsts f ON f.id = cust_acct_appl_id AND f.kind = 'ledger RF'
LEFT JOIN firsts r ON r.id = cust_acct_appl_id AND r.kind = 'ledger PAYMENT'
LEFT JOIN firsts s ON s.id = cust_acct_appl_id AND s.kind = 'statement'
