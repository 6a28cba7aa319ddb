WITH clicked AS (
    SELECT
        table_from, crm_product,
        min(CASE table_from[:2] WHEN '31' THEN link_dt WHEN '33' THEN mobile_provision_dt ELSE first_repay_dt END)
            - min(event_captured_dt) AS days
    FROM {onboarding_email_log}
    JOIN {onboarding_milestones} ON customer_id = cust_acct_appl_id
    WHERE table_from[:2] IN ('31', '33', '35')
    GROUP BY table_from, crm_product, customer_id
)
SELECT
    table_from, crm_product,
    count(*) AS clickers,
    count(*) FILTER (days < 0) AS done_before,
    count(*) FILTER (days BETWEEN 0 AND 7) AS done_in_week,
    done_in_week / nullif(clickers - done_before, 0) AS rate
FROM clicked
GROUP BY table_from, crm_product
