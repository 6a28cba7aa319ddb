SELECT
    crm_product,
    if(crm_account_active_flag <= 0, 1, 0) AS inactive,
    if(marketable_cards_flag <> 'Y' OR dns_digital_flag <> 'I', 1, 0) AS not_marketable,
    if(first_name IS NULL OR emailaddress IS NULL, 1, 0) AS missing_contact,
    if(spamhaus_optin = 'I' AND acma_optin IS NULL, 1, 0) AS spam_ineligible,
    if(creditlimit_amt - curr_bal_amt <= 300, 1, 0) AS low_otb,
    if(acma_optin = 'I' AND spamhaus_optin = 'I', 1, 0) AS optin_eligible,
    count(*) AS n
FROM account_details
JOIN account_eligibility USING (cust_acct_appl_id)
GROUP BY ALL
