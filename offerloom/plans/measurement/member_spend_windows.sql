WITH members AS (
    SELECT
        campaign_code, customer_id, first_day::DATE AS first_day, last_day::DATE AS last_day,
        CASE count(*)
            WHEN count(*) FILTER (control_group = 'Y') THEN 'control'
            WHEN count(*) FILTER (control_group = 'N') THEN 'treated'
            ELSE 'unclear'
        END AS arm
    FROM campaign_attribute
    JOIN (
        VALUES ('travel', '2023-07-04', '2023-09-30'), ('golden', '2023-11-01', '2023-11-30'),
            ('rate', '2024-02-26', '2024-03-25')
    ) windows (campaign_code, first_day, last_day) USING (campaign_code)
    WHERE NOT starts_with(customer_id, 'TEST')
    GROUP BY ALL
)
SELECT
    campaign_code, customer_id, arm,
    sum(if(first_day - trandate BETWEEN 1 AND 90, crm_amt_net, 0))::DECIMAL(28, 2) AS before_amt,
    sum(if(trandate BETWEEN first_day AND last_day, crm_amt_net, 0))::DECIMAL(28, 2) AS during_amt,
    sum(if(trandate - last_day BETWEEN 1 AND 30, crm_amt_net, 0))::DECIMAL(28, 2) AS after30_amt,
    sum(if(trandate - last_day BETWEEN 1 AND 60, crm_amt_net, 0))::DECIMAL(28, 2) AS after60_amt,
    sum(if(trandate - last_day BETWEEN 1 AND 90, crm_amt_net, 0))::DECIMAL(28, 2) AS after90_amt
FROM members
LEFT JOIN (SELECT DISTINCT * FROM card_txn WHERE crm_tran_type = 'SCH' AND crm_amt_net > 0)
    ON customer_id = cust_acct_appl_id
GROUP BY ALL
