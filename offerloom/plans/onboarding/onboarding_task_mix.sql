SELECT
    crm_product, application_channel, task_done,
    count(DISTINCT cust_acct_appl_id) AS accounts,
    accounts / sum(accounts) OVER (PARTITION BY crm_product, application_channel) AS share,
    count(DISTINCT cust_acct_appl_id) FILTER (control_group = 'Y') AS control_accounts
FROM {onboarding_audience}
GROUP BY crm_product, application_channel, task_done
