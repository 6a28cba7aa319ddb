SELECT
    customer_id, action.moment::DATE AS event_captured_dt, action.label AS table_from, campaign_id, campaign_name,
    lower(part[-1]) AS campaign_type,
    part[1] || '-' || coalesce(part[2], '') AS campaign_group
FROM (
    SELECT
        *,
        string_split(campaign_name, '_') AS part,
        unnest([
            ('email', '1. email sent', sent_dt),
            ('email', '00. email skipped', skipped_dt),
            ('email', '2. email open', first_opened_dt),
            ('email', '3. email activate', first_activated_dt),
            ('email', '6. email bounce', first_bounce_dt),
            ('email', '7. email opt_out', first_optout_dt),
            ('sms', '4. sms sent', sent_dt),
            ('sms', '01. sms skipped', skipped_dt),
            ('sms', '5. sms activate', first_activated_dt),
            ('sms', '8. sms opt_out', first_optout_dt)
        ]::STRUCT(channel TEXT, label TEXT, moment TIMESTAMP)[]) AS action
    FROM contact_history
)
WHERE action.channel = channel AND action.moment IS NOT NULL
