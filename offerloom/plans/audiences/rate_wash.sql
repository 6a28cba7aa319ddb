SELECT
    d.cust_acct_appl_id, c.beco_grade,
    (t.cust_acct_appl_id IS NULL)::INTEGER AS non_transactor,
    CASE
        WHEN d.crm_account_active_flag <= 0 THEN '1.ACCT-NOT-ACTIVE-EXCL'
        WHEN e.marketable_cards_flag <> 'Y' THEN '2.NON-MARKETABLE-AND-DNS-EXCL'
        WHEN d.first_name IS NULL OR d.emailaddress IS NULL THEN '3.MISSING-CONTACT-EXCL'
        WHEN non_transactor = 1 THEN '4.NON-TRANSACTORS'
        ELSE 'Total Passed Wash'
    END AS dropout_flag
FROM account_details d
JOIN account_eligibility e USING (cust_acct_appl_id)
LEFT JOIN account_card c USING (cust_acct_appl_id)
LEFT JOIN (
    SELECT DISTINCT cust_acct_appl_id FROM card_txn
    WHERE crm_tran_type = 'SCH' AND orgnbr = 330 AND year(trandate) = 2023
) t USING (cust_acct_appl_id)
WHERE d.crm_product = 'ROAM' AND e.dns_digital_flag = 'I' AND e.email_optout = 'I'
