WITH ev AS (SELECT * FROM user_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival_seq) = 1)
SELECT event_id, CAST(u.pos - 1 AS INTEGER) AS pos, u.sku
FROM ev, LATERAL (SELECT unnest(sku_list) AS sku, generate_subscripts(sku_list, 1) AS pos) AS u
