SELECT event_captured_dt::DATE AS event_dt, campaign_id, event_type, count(*) AS n
FROM (
    SELECT DISTINCT customer_id, campaign_id, event_type, event_captured_dt, offer_name
    FROM email_event
    WHERE campaign_id IS NOT NULL AND event_stored_dt <= event_captured_dt + INTERVAL 168 HOURS
)
GROUP BY ALL
