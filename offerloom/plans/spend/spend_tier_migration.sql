WITH averages AS (
    SELECT
        cust_acct_appl_id,
        trandate >= '2023-12-01' AS later,
        count(DISTINCT month(trandate)) AS months,
        ((sum(crm_amt_net) * 200)::BIGINT + months) // (2 * months) AS cents,
        CASE WHEN cents >= 200000 THEN 1 WHEN cents > 100000 THEN 2 ELSE 3 END AS tier
    FROM card_txn
    WHERE crm_tran_type = 'SCH' AND crm_amt_net > 0
        AND (trandate BETWEEN '2023-04-01' AND '2023-09-30' OR trandate BETWEEN '2023-12-01' AND '2024-05-31')
    GROUP BY 1, 2
),
moves AS (
    SELECT coalesce(b.tier, 4) AS tier_before, coalesce(a.tier, 4) AS tier_after, count(*) AS n
    FROM account_details
    LEFT JOIN (FROM averages WHERE NOT later) b USING (cust_acct_appl_id)
    LEFT JOIN (FROM averages WHERE later) a USING (cust_acct_appl_id)
    GROUP BY ALL
)
SELECT tier_before, tier_after, coalesce(n, 0) AS accounts, accounts / sum(n) OVER (PARTITION BY tier_before) AS share
FROM (SELECT (range // 4 + 1)::INTEGER AS tier_before, (range % 4 + 1)::INTEGER AS tier_after FROM range(16))
LEFT JOIN moves USING (tier_before, tier_after)
