WITH scoped AS (
    SELECT
        *,
        unnest(if(intl_label = 'International', ['all', 'intl', 'q' || (tran_year_mth[5:]::INTEGER + 2) // 3], ['all']))
            AS scope
    FROM {transaction_features}
),
averages AS (
    SELECT
        cust_acct_appl_id, scope,
        count(DISTINCT tran_year_mth) AS months,
        ((sum(crm_amt_net) * 200)::BIGINT + months) // (2 * months) AS cents
    FROM scoped
    GROUP BY cust_acct_appl_id, scope
)
SELECT
    cust_acct_appl_id,
    (max(if(scope = 'all', cents, 0)) * 0.01)::DECIMAL(28, 2) AS overall_avg_amt,
    (max(if(scope = 'intl', cents, 0)) * 0.01)::DECIMAL(28, 2) AS intl_avg_amt,
    (max(if(scope = 'q2', cents, 0)) * 0.01)::DECIMAL(28, 2) AS intl_q2_amt,
    (max(if(scope = 'q3', cents, 0)) * 0.01)::DECIMAL(28, 2) AS intl_q3_amt,
    (max(if(scope = 'q4', cents, 0)) * 0.01)::DECIMAL(28, 2) AS intl_q4_amt,
    (max(if(scope = 'q1', cents, 0)) * 0.01)::DECIMAL(28, 2) AS intl_q1_amt,
    ((sum(if(scope LIKE 'q%', cents, 0))::BIGINT + 2) // 4 * 0.01)::DECIMAL(28, 2) AS intl_avg_q_amt
FROM averages
GROUP BY cust_acct_appl_id
