WITH campaigns (campaign_code, marketing_strategy, marketing_program, first_day, last_day) AS (
    VALUES
        ('travel', 'SpendGet', 'Travel23', DATE '2023-07-04', DATE '2023-09-30'),
        ('golden', 'SpendGet', 'Golden23', DATE '2023-11-01', DATE '2023-11-30'),
        ('rate', 'Utilisation', 'Applications', DATE '2024-02-26', DATE '2024-03-25')
), responses AS (
    SELECT
        campaign_code, customer_id,
        count(*) FILTER (first_activated_dt::DATE BETWEEN first_day AND last_day) AS activations,
        count(*) FILTER (channel = 'email' AND first_opened_dt::DATE BETWEEN first_day AND last_day) AS opens
    FROM contact_history
    JOIN campaigns USING (marketing_strategy, marketing_program)
    GROUP BY ALL
)
SELECT
    campaign_code, customer_id, arm, threshold,
    during_amt AS spend_up_to_date,
    after30_amt AS spending_post30days, after60_amt AS spending_post60days, after90_amt AS spending_post90days,
    if(during_amt > 0, 'Y', 'N') AS spend_or_not_flag,
    if(during_amt >= threshold, 'Y', 'N') AS spend_qualified_flag,
    if(activations > 0, 'Y', 'N') AS offer_activated_flag,
    if(opens > 0, 'Y', 'N') AS email_opened_flag,
    if(arm = 'treated' AND spend_qualified_flag = 'Y' AND offer_activated_flag = 'Y', 'Y', 'N') AS offer_qualified_flag
FROM {member_spend_windows}
JOIN (SELECT campaign_code, customer_id, min(threshold) AS threshold FROM campaign_attribute GROUP BY ALL)
    USING (campaign_code, customer_id)
LEFT JOIN responses USING (campaign_code, customer_id)
