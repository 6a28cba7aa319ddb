SELECT
    marketable_cards_flag, dns_digital_flag, acma_optin, spamhaus_optin,
    if(marketable_cards_flag <> 'Y' OR dns_digital_flag <> 'I', 1, 0) AS not_marketable,
    if(spamhaus_optin = 'I' AND acma_optin IS NULL, 1, 0) AS spam_ineligible,
    if(acma_optin = 'I' AND spamhaus_optin = 'I', 1, 0) AS optin_eligible,
    count(*) AS n
FROM account_eligibility
GROUP BY ALL
