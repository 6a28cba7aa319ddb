WITH treated AS (
    SELECT
        *,
        count(DISTINCT customer_id) FILTER (table_from IN ('1. email sent', '4. sms sent'))
            OVER (PARTITION BY campaign_code, subsegment) AS reached
    FROM (
        SELECT 'golden' AS campaign_code, * FROM {golden_campaign_report}
        UNION ALL BY NAME SELECT 'travel' AS campaign_code, * FROM {travel_campaign_report}
        UNION ALL BY NAME SELECT 'rate' AS campaign_code, * FROM {rate_campaign_report}
    )
    WHERE control_group = 'N'
)
SELECT
    campaign_code, subsegment, table_from,
    count(DISTINCT customer_id) AS customers,
    reached,
    customers / nullif(reached, 0) AS rate
FROM treated
GROUP BY campaign_code, subsegment, table_from, reached
