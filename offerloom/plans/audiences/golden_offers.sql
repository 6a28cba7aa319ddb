WITH tiered AS (
    SELECT
        w.* EXCLUDE (crm_otb_amt, dropout_flag),
        avg_amt,
        CASE
            WHEN avg_amt >= 2000 OR nullif(y_sch_more_over_500, 'NaN') >= 0.85 THEN 1
            WHEN avg_amt > 1000 OR nullif(y_sch_more_under_500, 'NaN') >= 0.80 THEN 2
            WHEN avg_amt > 0 OR nullif(y_sch_less, 'NaN') >= 0.80 THEN 3
            ELSE 4
        END AS tier
    FROM {golden_wash} w
    LEFT JOIN {trailing_spend} USING (cust_acct_appl_id)
    LEFT JOIN {golden_scores} USING (cust_acct_appl_id)
    WHERE dropout_flag LIKE 'Total %'
)
SELECT
    * EXCLUDE (tier),
    ['1.SCH_MORE_OVER_$500', '2.SCH_MORE_UNDER_$500', '3.SCH_LESS', '4.SCH_INACTIVE'][tier] AS subseg,
    (ceil(coalesce(avg_amt, 0))::BIGINT + [2000, 1000, 500][tier] + 99) // 100 * 100 AS raw_threshold,
    if(raw_threshold > 6000, 6000, raw_threshold)::INTEGER AS threshold,
    ['100', '100', '50'][tier] AS offer
FROM tiered
