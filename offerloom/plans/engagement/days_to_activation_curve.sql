WITH customers AS (
    SELECT
        subsegment,
        min(days_to_action) FILTER (table_from IN ('3. email activate', '5. sms activate')) AS first_day
    FROM {golden_campaign_report}
    WHERE control_group = 'N'
    GROUP BY subsegment, customer_id
)
SELECT
    subsegment, days_to_action,
    count(*) FILTER (first_day = days_to_action) AS activations,
    count(*) FILTER (first_day <= days_to_action) AS cumulative,
    cumulative / count(*) AS cumulative_rate
FROM (SELECT *, unnest(range(30))::INTEGER AS days_to_action FROM customers)
GROUP BY subsegment, days_to_action
