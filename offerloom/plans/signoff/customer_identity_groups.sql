WITH RECURSIVE ids AS (
    SELECT cust_acct_appl_id AS account, 'master' AS system, customer_master_id AS id FROM account_card WHERE id <> ''
    UNION ALL
    SELECT cust_acct_appl_id, 'value', clv_customer_id FROM account_card WHERE clv_customer_id <> ''
),
reached (account, other) AS (
    SELECT cust_acct_appl_id, cust_acct_appl_id FROM account_card
    UNION
    SELECT reached.account, there.account
    FROM reached
    JOIN ids here ON here.account = reached.other
    JOIN ids there ON there.system = here.system AND there.id = here.id
)
SELECT
    account AS cust_acct_appl_id,
    min(other) AS group_id,
    count(DISTINCT other) AS group_size,
    count(DISTINCT control_group) = 2 AS mixed_holdout
FROM reached
LEFT JOIN (FROM campaign_attribute WHERE campaign_code = 'golden' AND control_group IN ('Y', 'N'))
    ON customer_id = other
GROUP BY account
