SELECT
    customer_id, send.campaign_id,
    send.event_captured_dt AS sent_dt,
    min(optout.event_captured_dt) AS optout_dt,
    (sent_dt::DATE - optout_dt::DATE)::INTEGER AS days_after
FROM email_event send
JOIN email_event optout USING (customer_id)
WHERE send.event_type = 'sent' AND optout.event_type = 'opt_out' AND send.event_captured_dt > optout.event_captured_dt
    AND NOT contains(customer_id, 'TEST')
    AND NOT EXISTS (FROM launch_state WHERE campaign_id = send.campaign_id AND marketing_strategy = 'Service')
GROUP BY customer_id, send.campaign_id, send.event_captured_dt
