SELECT
    campaign_code, crm_product,
    count(*) FILTER (arm = 'treated') AS n_treated,
    count(*) FILTER (arm = 'control') AS n_control,
    avg(before_amt) FILTER (arm = 'treated') AS mean_treated,
    avg(before_amt) FILTER (arm = 'control') AS mean_control,
    (mean_treated - mean_control) / nullif(
        sqrt((var_samp(before_amt) FILTER (arm = 'treated') + var_samp(before_amt) FILTER (arm = 'control')) / 2), 0
    ) AS std_diff
FROM {member_spend_windows}
LEFT JOIN account_card ON customer_id = cust_acct_appl_id
WHERE arm <> 'unclear'
GROUP BY campaign_code, crm_product
