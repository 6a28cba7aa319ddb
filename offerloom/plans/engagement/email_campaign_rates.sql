WITH recipients AS (
    SELECT campaign_id, list(DISTINCT event_type) AS kinds
    FROM email_event
    WHERE campaign_id IS NOT NULL AND NOT contains(customer_id, 'TEST')
    GROUP BY campaign_id, customer_id
),
names AS (
    SELECT DISTINCT ON (campaign_id) campaign_id, campaign_name
    FROM launch_state
    ORDER BY campaign_id, launch_completed_dt DESC NULLS LAST, campaign_name NULLS LAST
)
SELECT
    campaign_id, campaign_name,
    count(*) FILTER (list_contains(kinds, 'sent')) AS sent,
    count(*) FILTER (list_has_all(kinds, ['sent', 'open'])) AS opened,
    count(*) FILTER (list_has_all(kinds, ['sent', 'click'])) AS clicked,
    count(*) FILTER (list_has_all(kinds, ['sent', 'bounce'])) AS bounced,
    count(*) FILTER (list_has_all(kinds, ['sent', 'opt_out'])) AS opted_out,
    opened / nullif(sent, 0) AS open_rate,
    clicked / nullif(sent, 0) AS click_rate
FROM recipients
LEFT JOIN names USING (campaign_id)
GROUP BY campaign_id, campaign_name
