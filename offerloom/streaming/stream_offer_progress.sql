WITH members AS (
    SELECT customer_id, min(threshold) AS threshold
    FROM campaign_attribute
    WHERE campaign_code = 'golden' AND control_group = 'N' AND threshold IS NOT NULL
    GROUP BY customer_id
),
purchases AS (
    SELECT *, sum(crm_amt_net) OVER (PARTITION BY cust_acct_appl_id ORDER BY trandate) AS so_far
    FROM (SELECT DISTINCT * FROM card_txn)
    WHERE crm_tran_type = 'SCH' AND crm_amt_net > 0 AND trandate BETWEEN '2023-11-01' AND '2023-11-30'
)
SELECT
    customer_id, threshold,
    sum(crm_amt_net)::DECIMAL(28, 2) AS spend,
    count(*) AS txn_cnt,
    greatest(threshold - spend, 0)::DECIMAL(28, 2) AS remaining,
    min(trandate) FILTER (so_far >= threshold) AS qualified_dt
FROM members
JOIN purchases ON customer_id = cust_acct_appl_id
GROUP BY customer_id, threshold
