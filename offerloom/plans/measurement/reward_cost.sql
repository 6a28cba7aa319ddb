WITH chosen AS (
    SELECT DISTINCT ON (campaign_code, customer_id)
        campaign_code, crm_product, subseg,
        try_cast(offer AS BIGINT) AS amount,
        coalesce(offer_qualified_flag = 'Y', false) AS qualified
    FROM campaign_attribute
    WHERE campaign_code IN ('golden', 'travel') AND control_group = 'N' AND NOT starts_with(customer_id, 'TEST')
        AND regexp_full_match(offer, '[0-9]{1,6}')
    ORDER BY campaign_code, customer_id, qualified DESC, amount DESC, crm_product NULLS LAST, subseg NULLS LAST
)
SELECT
    campaign_code, crm_product, subseg,
    count(*) AS members,
    sum(amount)::BIGINT AS max_cost,
    count(*) FILTER (qualified) AS rewarded,
    coalesce(sum(amount) FILTER (qualified), 0)::BIGINT AS cost,
    cost / members AS cost_per_member
FROM chosen
GROUP BY campaign_code, crm_product, subseg
