SELECT DISTINCT * FROM campaign_attribute WHERE NOT starts_with(customer_id, 'TEST') AND control_group IN ('N', 'Y')
