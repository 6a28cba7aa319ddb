SELECT
    customer_id, campaign_id, channel,
    min(sent_dt) AS sent_dt,
    min(skipped_dt) AS skipped_dt,
    min(first_opened_dt) AS first_opened_dt,
    min(first_activated_dt) AS first_activated_dt,
    min(first_bounce_dt) AS first_bounce_dt,
    min(first_optout_dt) AS first_optout_dt
FROM contact_history
WHERE customer_id IS NOT NULL AND campaign_id IS NOT NULL
GROUP BY ALL
