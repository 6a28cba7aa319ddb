SELECT
    cust_acct_appl_id, crm_product,
    (('0x' || md5(cust_acct_appl_id)[:8])::BIGINT % 100)::INTEGER AS bucket,
    if(bucket < 10, 'Y', 'N') AS control_group
FROM account_card
