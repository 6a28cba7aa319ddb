SELECT
    a.*,
    if(w.source_system IS NULL, 'N', 'Y') AS mobile_provisioned_flag,
    d.stmt_pref_flag,
    if(e.marketable_emob_flag = 'Y', 'Y', 'N') AS marketable_emob_flag,
    if(e.serviceable_flag = 'Y', 'Y', 'N') AS serviceable_flag,
    e.dns_digital_flag AS cem_optout_flag,
    if(list_has_any(t.kinds, ['SCH', 'RF', 'CASH']), 'Y', 'N') AS card_used_flag,
    if(list_contains(t.kinds, 'SCH'), 'Y', 'N') AS scheme_purchase_flag,
    if(list_contains(t.kinds, 'PAYMENT'), 'Y', 'N') AS pay_statement_flag,
    len([done FOR done IN [a.mobileapp_link_flag, a.crm_card_activation_flag, card_used_flag, pay_statement_flag]
        IF done = 'Y'])::INTEGER AS task_done,
    h.control_group
FROM {onboarding_accounts} a
JOIN {hash_control_group} h USING (cust_acct_appl_id)
LEFT JOIN account_details d USING (cust_acct_appl_id)
LEFT JOIN account_eligibility e USING (cust_acct_appl_id)
LEFT JOIN (SELECT cust_acct_appl_id, list(DISTINCT crm_tran_type) AS kinds FROM card_txn GROUP BY ALL) t
    USING (cust_acct_appl_id)
LEFT JOIN (
    SELECT DISTINCT cust_acct_appl_id, source_system
    FROM mobile_wallet
    WHERE active_status = 'Y' AND wallet_type IN ('WalletA', 'WalletB', 'WalletC', 'WalletD', 'WalletE')
) w USING (cust_acct_appl_id)
