SELECT
    campaign_code, customer_id,
    count(DISTINCT (channel, campaign_id, sent_dt)) AS sends,
    min(sent_dt) AS first_sent_dt,
    bool_or(first_activated_dt IS NOT NULL) AS activated
FROM campaign_attribute member
JOIN (VALUES ('golden', 'Golden23'), ('travel', 'Travel23'), ('rate', 'Applications'))
    programs (campaign_code, marketing_program) USING (campaign_code)
JOIN contact_history USING (customer_id, marketing_program)
WHERE member.control_group = 'Y' AND NOT starts_with(customer_id, 'TEST') AND sent_dt IS NOT NULL
GROUP BY ALL
