WITH ranked AS (
    SELECT
        score_model, cust_acct_appl_id,
        max(y_sch_more_over_500) AS score,
        row_number() OVER (PARTITION BY score_model ORDER BY score DESC, cust_acct_appl_id) AS place,
        count(*) OVER (PARTITION BY score_model) AS n
    FROM propensity_score
    WHERE year_month = '2022Nov' AND cust_acct_appl_id IS NOT NULL AND y_sch_more_over_500 BETWEEN 0 AND 1
    GROUP BY score_model, cust_acct_appl_id
),
risen AS (
    SELECT cust_acct_appl_id
    FROM (SELECT DISTINCT * FROM card_txn)
    WHERE crm_tran_type = 'SCH' AND crm_amt_net > 0 AND trandate BETWEEN '2022-11-01' AND '2022-12-31'
    GROUP BY cust_acct_appl_id
    HAVING sum(if(month(trandate) = 12, crm_amt_net, -crm_amt_net)) > 500
)
SELECT
    score_model,
    (10 * (place - 1) // n + 1)::INTEGER AS decile,
    count(*) AS accounts,
    avg(score) AS mean_score,
    count(risen.cust_acct_appl_id) AS responders,
    responders / accounts AS response_rate
FROM ranked
LEFT JOIN risen USING (cust_acct_appl_id)
GROUP BY 1, 2
