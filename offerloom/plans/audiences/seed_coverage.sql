WITH cells AS (
    SELECT control_group, count(*) AS members
    FROM campaign_attribute
    WHERE campaign_code = 'golden' AND control_group IN ('Y', 'N') AND NOT starts_with(customer_id, 'TEST')
    GROUP BY crm_product, crm_product_variant, seg, subseg, control_group
)
SELECT
    control_group, offer_activated_flag,
    count(*) FILTER (control_group = 'N' OR offer_activated_flag = 'N') AS spend_qualified_flag_n,
    count(*) FILTER (control_group = 'N' AND (offer_activated_flag = 'N' OR members > 1)) AS spend_qualified_flag_y
FROM (SELECT *, unnest(['N', 'Y']) AS offer_activated_flag FROM cells)
WHERE offer_activated_flag = 'N' OR EXISTS (FROM cells WHERE control_group = 'N')
GROUP BY ALL
