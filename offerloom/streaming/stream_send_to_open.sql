SELECT
    send.customer_id, send.campaign_id,
    send.event_captured_dt AS sent_dt,
    min(opening.event_captured_dt) AS opened_dt,
    (epoch_us(opened_dt) - epoch_us(sent_dt)) // 1000000 AS seconds_to_open
FROM email_event send
LEFT JOIN (FROM email_event WHERE event_type = 'open') opening
    ON opening.customer_id = send.customer_id AND opening.campaign_id = send.campaign_id
    AND opening.event_captured_dt BETWEEN send.event_captured_dt AND send.event_captured_dt + INTERVAL 72 HOURS
WHERE send.event_type = 'sent'
    AND send.customer_id IS NOT NULL AND send.campaign_id IS NOT NULL AND send.event_captured_dt IS NOT NULL
GROUP BY send.customer_id, send.campaign_id, send.event_captured_dt
