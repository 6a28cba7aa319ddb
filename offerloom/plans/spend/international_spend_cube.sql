SELECT
    cust_acct_appl_id, tran_year_mth, intl_label, mcc_group, if_intl_spend_online, if_intl_spend_other,
    mobilewallet_flag,
    'Q' || quarter(strptime(tran_year_mth, '%Y%m')) AS quarter,
    sum(crm_amt_net)::DECIMAL(28, 2) AS txn_amt,
    count(*) AS txn_cnt
FROM {transaction_features}
GROUP BY ALL
