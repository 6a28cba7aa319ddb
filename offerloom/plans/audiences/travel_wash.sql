SELECT
    d.cust_acct_appl_id, c.crm_otb_amt, e.acma_optin, e.spamhaus_optin,
    if(e.acma_optin = 'I' AND e.spamhaus_optin = 'I', 1, 0) AS optin_eligible,
    CASE
        WHEN d.crm_account_active_flag <= 0 THEN '1.ACCT-NOT-ACTIVE-EXCL'
        WHEN e.marketable_cards_flag <> 'Y' OR e.dns_digital_flag <> 'I' THEN '2.NON-MARKETABLE-AND-DNS-EXCL'
        WHEN d.first_name IS NULL OR d.emailaddress IS NULL THEN '3.MISSING-CONTACT-EXCL'
        WHEN d.creditlimit_amt - d.curr_bal_amt <= 300 THEN '4.OTB-LESSTHAN-300-EXCL'
        ELSE 'Total Passed Wash'
    END AS dropout_flag
FROM account_details d
JOIN account_eligibility e USING (cust_acct_appl_id)
LEFT JOIN account_card c USING (cust_acct_appl_id)
WHERE d.crm_product = 'ROAM'
