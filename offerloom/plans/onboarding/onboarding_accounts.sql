SELECT
    cust_acct_appl_id, customer_master_id, clv_customer_id, open_dt, crm_product, crm_product_variant,
    if(merchant IN ('Brindlewick', 'Quorvale', 'Oakenmere', 'Lumavox', 'Vexley''s'), application_channel, 'Internet')
        AS application_channel,
    merchant AS originating_merchant,
    mobileapp_link_flag, crm_otb_amt,
    if(crm_card_activation_flag = 1, 'Y', 'N') AS crm_card_activation_flag,
    if(ach_flag = 'Y', 'Y', 'N') AS ach_flag,
    if(curr_bal_amt > 0, 'Y', 'N') AS amt_due_flag,
    (DATE '2024-06-30' - open_dt)::INTEGER AS days_on_book
FROM (SELECT *, top_dealer_name.replace('NZ ', '').replace(' NZ', '') AS merchant FROM account_card)
WHERE open_dt >= '2023-08-07' AND crm_product IN ('SHOP', 'FLEX', 'FLEXNZ', 'ROAM')
