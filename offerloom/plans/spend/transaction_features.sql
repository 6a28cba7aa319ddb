SELECT
    txn_id, cust_acct_appl_id, crm_amt_net,
    strftime(trandate, '%Y%m') AS tran_year_mth,
    (trandate - DATE '2023-03-30')::INTEGER AS days_btw,
    (2023 - year(trandate)) * 12 + 3 - month(trandate) + (30 - day(trandate)) / 31 AS mths_btw,
    coalesce(mcc_group, 'UNKNOWN') AS mcc_group,
    coalesce(crm_merchant, 'SCH') AS crm_merchant,
    CASE crm_intl_flag WHEN 1 THEN 'International' WHEN 0 THEN 'Domestic' ELSE 'Unknown' END AS intl_label,
    if(online, 'Y', coalesce(crm_pos_entry, 'UNKNOWN')) AS if_online_spend,
    coalesce(['N', 'Y'][1 + abroad::INTEGER * online::INTEGER], 'Unknown') AS if_intl_spend_online,
    coalesce(['N', 'Y'][1 + abroad::INTEGER * (NOT online)::INTEGER], 'Unknown') AS if_intl_spend_other,
    (crm_mobilewallet_type IS NOT NULL)::INTEGER AS mobilewallet_flag
FROM (SELECT *, crm_pos_entry = 'CARDNOTPRESENT_ONLINE' AS online, crm_intl_flag = 1 AS abroad FROM card_txn)
WHERE crm_tran_type = 'SCH' AND crm_amt_net > 0 AND orgnbr = 330 AND trandate BETWEEN '2022-04-01' AND '2023-03-30'
