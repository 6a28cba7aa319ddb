SELECT
    acma_optin, spamhaus_optin,
    count(*) AS num,
    format('{:,}', num) AS num_leads,
    if(acma_optin = 'I' AND spamhaus_optin = 'I', 1, 0) AS optin_eligible
FROM campaign_attribute
LEFT JOIN account_eligibility ON customer_id = cust_acct_appl_id
WHERE campaign_code = 'travel' AND control_group = 'N'
GROUP BY acma_optin, spamhaus_optin
