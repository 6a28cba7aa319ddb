SELECT
    d.cust_acct_appl_id, d.crm_product, d.crm_product_variant, d.first_name, d.emailaddress,
    e.acma_optin, e.spamhaus_optin, c.crm_otb_amt
FROM account_details d
JOIN account_eligibility e USING (cust_acct_appl_id)
LEFT JOIN account_card c USING (cust_acct_appl_id)
WHERE d.crm_product IN ('SHOP', 'FLEX', 'FLEXNZ')
    AND coalesce(d.crm_account_active_flag, 1) > 0
    AND coalesce(e.marketable_cards_flag, 'Y') = 'Y' AND coalesce(e.dns_digital_flag, 'I') = 'I'
    AND d.first_name IS NOT NULL AND d.emailaddress IS NOT NULL
    AND (e.spamhaus_optin IS DISTINCT FROM 'I' OR e.acma_optin IS NOT NULL)
    AND coalesce(d.creditlimit_amt - d.curr_bal_amt > 300, true)
