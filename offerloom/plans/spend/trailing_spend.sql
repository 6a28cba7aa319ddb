SELECT
    cust_acct_appl_id, orgnbr,
    sum(crm_amt_net)::DECIMAL(28, 2) AS txn_amt,
    count(*) AS txn_cnt,
    count(DISTINCT date_trunc('month', trandate))::INTEGER AS active_months,
    -- Division of decimals is inexact here, so halves are rounded up in whole cents.
    (((txn_amt * 200)::BIGINT + active_months) // (2 * active_months) * 0.01)::DECIMAL(28, 2) AS avg_amt
FROM card_txn
WHERE crm_tran_type = 'SCH' AND crm_amt_net > 0 AND orgnbr IN (160, 161, 450, 550)
    AND trandate BETWEEN '2023-04-01' AND '2023-09-30'
GROUP BY cust_acct_appl_id, orgnbr
