SELECT
    customer_id,
    least(opted_out, bounced) AS suppressed_dt,
    if(suppressed_dt = opted_out, 'opt_out', 'bounce') AS reason
FROM (
    SELECT
        customer_id,
        min(event_captured_dt) FILTER (event_type = 'opt_out') AS opted_out,
        list_sort(list(DISTINCT event_captured_dt) FILTER (event_type = 'bounce'))[2] AS bounced
    FROM email_event
    WHERE customer_id IS NOT NULL AND event_captured_dt IS NOT NULL
    GROUP BY customer_id
)
WHERE suppressed_dt IS NOT NULL
