SELECT event_id, user_id, event_time AT TIME ZONE 'UTC' AS event_time, amount_cents
FROM user_events WHERE event_type = 'purchase'
