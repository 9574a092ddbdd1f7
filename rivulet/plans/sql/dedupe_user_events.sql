WITH ev AS (SELECT * FROM user_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival_seq) = 1)
SELECT event_id, arrival_seq, event_time AT TIME ZONE 'UTC' AS event_time, user_id, channel, event_type,
       amount_cents, sku_list, detail
FROM ev
