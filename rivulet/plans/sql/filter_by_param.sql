SELECT event_id, amount_cents FROM user_events WHERE amount_cents > 1
