SELECT
    d.cust_acct_appl_id, d.crm_product, round(d.creditlimit_amt)::BIGINT AS creditlimit, c.crm_otb_amt,
    if(d.crm_account_active_flag <= 0, 1, 0) AS inactive,
    if(e.marketable_cards_flag <> 'Y' OR e.dns_digital_flag <> 'I', 1, 0) AS not_marketable,
    if(d.first_name IS NULL OR d.emailaddress IS NULL, 1, 0) AS missing_contact,
    if(e.spamhaus_optin = 'I' AND e.acma_optin IS NULL, 1, 0) AS spam_ineligible,
    if(d.creditlimit_amt - d.curr_bal_amt <= 300, 1, 0) AS low_otb,
    if(e.acma_optin = 'I' AND e.spamhaus_optin = 'I', 1, 0) AS optin_eligible
FROM account_details d
JOIN account_eligibility e USING (cust_acct_appl_id)
LEFT JOIN account_card c USING (cust_acct_appl_id)
WHERE d.crm_product IN ('SHOP', 'FLEX', 'FLEXNZ')
