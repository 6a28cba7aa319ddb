SELECT
    cust_acct_appl_id,
    strftime(trandate, '%Y%m') AS tran_year_mth,
    sum(crm_amt_net)::DECIMAL(28, 2) AS txn_amt,
    count(*) AS txn_cnt,
    sum(if(crm_intl_flag = 1, crm_amt_net, 0))::DECIMAL(28, 2) AS intl_amt,
    max(load_dt) AS last_load_dt
FROM (SELECT DISTINCT * FROM card_txn)
WHERE crm_tran_type = 'SCH' AND crm_amt_net > 0 AND cust_acct_appl_id IS NOT NULL AND trandate IS NOT NULL
GROUP BY ALL
