SELECT event_id, user_id, event_type AS kind, amount_cents / 100.0 AS amount, 'user_events' AS source
FROM user_events
