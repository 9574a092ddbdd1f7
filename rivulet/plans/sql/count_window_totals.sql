WITH ev AS (SELECT * FROM user_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival_seq) = 1), a AS (
  SELECT *, (row_number() OVER (PARTITION BY user_id ORDER BY arrival_seq, event_id) - 1) // 1000 + 1 AS block
  FROM ev)
SELECT user_id, CAST(block AS INTEGER) AS block, count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       sum(amount_cents) AS amount_cents
FROM a GROUP BY user_id, block HAVING count(*) = 1000
