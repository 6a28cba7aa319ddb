WITH actions AS (
    SELECT *, bool_or(table_from = '1. Email Sent') OVER (PARTITION BY campaign_group, customer_id) AS got_it
    FROM (SELECT DISTINCT campaign_group, customer_id, table_from FROM {onboarding_email_log})
), counts AS (
    SELECT
        campaign_group, table_from, count(*) FILTER (got_it) AS customers, count(*) FILTER (NOT got_it) AS without_send
    FROM actions
    GROUP BY campaign_group, table_from
)
SELECT counts.*, coalesce(sends.customers, 0) AS sent, counts.customers / sends.customers AS rate
FROM counts
LEFT JOIN (FROM counts WHERE table_from = '1. Email Sent') sends
    ON sends.campaign_group IS NOT DISTINCT FROM counts.campaign_group
