WITH arms AS (
    SELECT
        customer_id AS cust_acct_appl_id,
        min(control_group) = 'N' AS treated,
        count(*) FILTER (sent_dt < TIMESTAMP '2024-07-01') > 0 AS mailed
    FROM onboarding_contact
    WHERE NOT starts_with(customer_id, 'TEST')
    GROUP BY customer_id
    HAVING count(*) IN (count(*) FILTER (control_group = 'N'), count(*) FILTER (control_group = 'Y'))
), accounts AS (
    SELECT cust_acct_appl_id, milestone, max(if(day <= 60, 1, 0)) AS reached
    FROM (
        SELECT
            *,
            unnest(['link', 'mobile_provision', 'activation', 'sch', 'rf', 'repay', 'stmt']) AS milestone,
            unnest([link_day, mobile_provision_day, activation_day, sch_day, rf_day, repay_day, stmt_day]) AS day
        FROM {onboarding_milestones}
        WHERE days_on_book >= 60
    )
    GROUP BY ALL
)
SELECT
    milestone,
    count(*) FILTER (treated) AS n_treated,
    count(*) FILTER (NOT treated) AS n_control,
    count(*) FILTER (treated AND mailed) AS mailed_treated,
    count(*) FILTER (NOT treated AND mailed) AS mailed_control,
    avg(reached) FILTER (treated) AS treated_rate,
    avg(reached) FILTER (NOT treated) AS control_rate,
    CASE WHEN mailed_control < n_control THEN treated_rate - control_rate END AS lift,
    CASE WHEN mailed_control < n_control THEN
        sqrt(var_samp(reached) FILTER (treated) / n_treated + var_samp(reached) FILTER (NOT treated) / n_control)
    END AS std_error
FROM accounts
JOIN arms USING (cust_acct_appl_id)
GROUP BY milestone
