SELECT
    cust_acct_appl_id,
    min(trandate) FILTER (crm_tran_type = 'SCH') AS first_sch_dt,
    (first_sch_dt - open_dt)::INTEGER AS sch_day,
    count(*) FILTER (crm_tran_type = 'SCH') AS freq_sch,
    coalesce(sum(crm_amt_net) FILTER (crm_tran_type = 'SCH'), 0)::DECIMAL(28, 2) AS amount_sch,
    min(trandate) FILTER (crm_tran_type = 'RF') AS first_rf_dt,
    min(trandate) FILTER (crm_tran_type = 'PAYMENT') AS first_repay_dt
FROM {onboarding_accounts}
JOIN (SELECT DISTINCT * FROM card_txn) USING (cust_acct_appl_id)
WHERE crm_tran_type IN ('SCH', 'RF', 'PAYMENT')
GROUP BY cust_acct_appl_id, open_dt
