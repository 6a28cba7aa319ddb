WITH credited AS (
    SELECT DISTINCT ON (txn_id) campaign_id, cust_acct_appl_id, crm_amt_net
    FROM card_txn
    LEFT JOIN (FROM email_event WHERE event_type = 'click' AND campaign_id IS NOT NULL)
        ON customer_id = cust_acct_appl_id AND event_captured_dt::DATE BETWEEN trandate - 7 AND trandate
    WHERE crm_tran_type = 'SCH' AND crm_amt_net > 0 AND cust_acct_appl_id IS NOT NULL AND trandate IS NOT NULL
    ORDER BY txn_id, event_captured_dt DESC, campaign_id
)
SELECT
    campaign_id,
    count(*) AS purchases,
    sum(crm_amt_net)::DECIMAL(28, 2) AS amount,
    count(DISTINCT cust_acct_appl_id) AS customers
FROM credited
GROUP BY campaign_id
