WITH actions (table_from, event_type, link, category) AS (
    VALUES
        ('1. Email Sent', 'sent', NULL, NULL),
        ('2. Email Unique Open', 'open', NULL, NULL),
        ('30. Unique Click', 'click', NULL, NULL),
        ('31. Get the App Click', 'click', 'Get_the_app%', NULL),
        ('32. Where to Shop Page Click', 'click', 'Tell_me_more%', NULL),
        ('33. Digital Wallet Page Click', 'click', 'Find_out_more%', NULL),
        ('34. Ways to Pay Click', 'click', 'Ways_to_pay%', NULL),
        ('35. Pay Bill Click', 'click', 'Pay_Bill%', NULL),
        ('36. Survey click', 'click', NULL, 'Survey%'),
        ('5. Email Bounce', 'bounce', NULL, NULL),
        ('6. Email Opt_out', 'opt_out', NULL, NULL),
        ('7. Email Skipped', 'skipped', NULL, NULL)
)
SELECT customer_id, campaign_id, campaign_name, table_from, min(e.event_captured_dt)::DATE AS event_captured_dt,
    campaign_group
FROM email_event e
JOIN {onboarding_campaigns} USING (campaign_id)
JOIN actions USING (event_type)
WHERE (link IS NULL OR offer_name LIKE link) AND (category IS NULL OR offer_category LIKE category)
    AND NOT contains(customer_id, 'TEST')
GROUP BY ALL
HAVING min(e.event_captured_dt) >= '2023-08-10'
