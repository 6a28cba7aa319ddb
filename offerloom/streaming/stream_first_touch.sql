SELECT customer_id, campaign_id, event_type, min(event_captured_dt) AS first_dt, max(event_captured_dt) AS last_dt
FROM email_event
WHERE NOT contains(customer_id, 'TEST') AND campaign_id IS NOT NULL AND event_captured_dt IS NOT NULL
GROUP BY ALL
