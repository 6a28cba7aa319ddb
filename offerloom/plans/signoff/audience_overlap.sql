WITH sides AS (
    SELECT campaign_code, control_group, list(DISTINCT customer_id) AS customers
    FROM campaign_attribute
    WHERE control_group IN ('Y', 'N') AND NOT starts_with(customer_id, 'TEST')
    GROUP BY ALL
)
SELECT
    a.campaign_code AS campaign_a, a.control_group AS control_a,
    b.campaign_code AS campaign_b, b.control_group AS control_b,
    len(a.customers) AS size_a, len(b.customers) AS size_b,
    len(list_intersect(a.customers, b.customers)) AS shared,
    shared / (size_a + size_b - shared) AS jaccard
FROM sides a
JOIN sides b ON a.campaign_code < b.campaign_code
