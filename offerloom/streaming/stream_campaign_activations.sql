WITH firsts AS (
    SELECT DISTINCT ON (customer_id) customer_id, first_activated_dt::DATE AS activation_dt, channel
    FROM contact_history
    WHERE marketing_program = 'Golden23' AND strftime(first_activated_dt, '%Y%m') = '202311'
    ORDER BY customer_id, first_activated_dt, channel
)
SELECT activation_dt, channel, subseg, count(DISTINCT customer_id) AS customers
FROM firsts
JOIN campaign_attribute USING (customer_id)
WHERE campaign_code = 'golden' AND control_group = 'N' AND NOT starts_with(customer_id, 'TEST')
GROUP BY ALL
