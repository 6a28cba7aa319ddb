WITH welcomes AS (
    FROM email_event
    WHERE event_type = 'sent' AND campaign_id IN (
        SELECT campaign_id
        FROM launch_state
        WHERE marketing_strategy = 'Onboarding' AND marketing_program = 'Lifecycle'
            AND contains(campaign_name, 'Welcome')
    )
)
SELECT
    cust_acct_appl_id,
    min(event_captured_dt)::DATE AS first_sent_dt,
    (first_sent_dt - open_dt)::INTEGER AS sent_day,
    CASE
        WHEN sent_day IS NULL THEN 'none'
        WHEN sent_day < 3 THEN 'early'
        WHEN sent_day > 6 THEN 'late'
        ELSE 'on_time'
    END AS status
FROM {onboarding_accounts}
LEFT JOIN welcomes ON customer_id = cust_acct_appl_id
WHERE days_on_book > 6
GROUP BY cust_acct_appl_id, open_dt
