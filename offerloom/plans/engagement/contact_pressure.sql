WITH events AS (
    SELECT *, date_trunc('week', event_captured_dt) AS week
    FROM email_event
    WHERE NOT contains(customer_id, 'TEST') AND event_captured_dt IS NOT NULL
), mailed AS (
    SELECT customer_id, week, count(DISTINCT [campaign_id]) AS campaigns
    FROM events
    WHERE event_type = 'sent'
    GROUP BY ALL
)
SELECT campaigns, count(*) AS customer_weeks, count(event_type) AS opt_outs, opt_outs / customer_weeks AS opt_out_rate
FROM mailed
LEFT JOIN (SELECT DISTINCT customer_id, week, event_type FROM events WHERE event_type = 'opt_out')
    USING (customer_id, week)
GROUP BY campaigns
