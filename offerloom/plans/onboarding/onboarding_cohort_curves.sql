WITH offsets AS (
    SELECT
        cust_acct_appl_id, days_on_book,
        strftime(open_dt, '%Y%m') AS cohort,
        unnest(['link', 'mobile_provision', 'activation', 'sch', 'rf', 'repay', 'stmt']) AS milestone,
        unnest([link_day, mobile_provision_day, activation_day, sch_day, rf_day, repay_day, stmt_day]) AS days
    FROM {onboarding_milestones}
)
SELECT
    cohort, milestone, horizon,
    count(DISTINCT cust_acct_appl_id) AS eligible,
    count(DISTINCT cust_acct_appl_id) FILTER (days <= horizon) AS reached,
    reached / eligible AS rate
FROM (SELECT *, unnest([7, 14, 30, 60]) AS horizon FROM offsets)
WHERE days_on_book >= horizon
GROUP BY cohort, milestone, horizon
