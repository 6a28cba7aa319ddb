WITH tiered AS (
    SELECT
        cust_acct_appl_id, crm_otb_amt, optin_eligible,
        round(creditlimit_amt) AS creditlimit,
        coalesce(intl_avg_q_amt, 0) AS spend,
        CASE
            WHEN spend >= 2000 OR nullif(y_sch_more_over_500, 'NaN') >= 0.80 THEN 1
            WHEN spend > 1001 OR nullif(y_sch_more_under_500, 'NaN') >= 0.80 THEN 2
            WHEN (spend > 0 AND spend < 1000) OR nullif(y_sch_less, 'NaN') >= 0.70 THEN 3
            WHEN spend = 0 OR nullif(y_sch_no, 'NaN') >= 0.70 THEN 4
        END AS tier
    FROM {travel_wash}
    JOIN account_details USING (cust_acct_appl_id)
    LEFT JOIN {quarterly_international_spend} USING (cust_acct_appl_id)
    LEFT JOIN (FROM propensity_score WHERE score_model = 'roam') USING (cust_acct_appl_id)
    WHERE dropout_flag = 'Total Passed Wash'
)
SELECT
    *,
    ['1.SCH_MORE_OVER_$500', '2.SCH_MORE_UNDER_$500', '3.SCH_LESS', '4.SCH_INACTIVE'][tier] AS subseg,
    if(tier = 4, 1000, (ceil(spend)::BIGINT + [2000, 1500, 1200][tier] + 99) // 100 * 100) AS raw_threshold,
    least(raw_threshold, 6000)::INTEGER AS threshold,
    ['150', '100', '50', '50'][tier] AS offer
FROM tiered
WHERE tier IS NOT NULL
