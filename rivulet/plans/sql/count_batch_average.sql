WITH ev AS (SELECT * FROM user_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival_seq) = 1), a AS (
  SELECT user_id, amount_cents,
         (row_number() OVER (PARTITION BY user_id ORDER BY arrival_seq, event_id) - 1) // 3 + 1 AS batch
  FROM ev WHERE amount_cents IS NOT NULL)
SELECT user_id, CAST(batch AS INTEGER) AS batch,
       CAST(trunc(sum(amount_cents) / 3) AS BIGINT) AS avg_cents
FROM a GROUP BY user_id, batch HAVING count(*) = 3
