WITH ev AS (SELECT * FROM user_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival_seq) = 1), a AS (
  SELECT user_id, amount_cents, row_number() OVER (PARTITION BY user_id ORDER BY arrival_seq, event_id) AS pos
  FROM ev),
w AS (
  SELECT user_id, pos,
         count(*) OVER (PARTITION BY user_id ORDER BY pos ROWS BETWEEN 999 PRECEDING AND CURRENT ROW) AS events,
         sum(amount_cents) OVER (PARTITION BY user_id ORDER BY pos ROWS BETWEEN 999 PRECEDING AND CURRENT ROW) AS amount_cents
  FROM a)
SELECT user_id, CAST(pos AS INTEGER) AS position, CAST(events AS INTEGER) AS events, amount_cents::BIGINT AS amount_cents
FROM w WHERE pos % 100 = 0
