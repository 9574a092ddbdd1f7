WITH ev AS (SELECT * FROM user_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival_seq) = 1), cur AS (SELECT * FROM accounts QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY updated_at DESC, money DESC NULLS LAST, name DESC NULLS LAST, age DESC NULLS LAST) = 1), curr AS (SELECT * FROM cur WHERE NOT is_deleted), c AS (SELECT user_id, count(*) AS events FROM ev GROUP BY user_id)
SELECT coalesce(curr.account_id, c.user_id) AS user_id,
       CASE WHEN curr.account_id IS NULL THEN 'null' ELSE curr.name END AS name, c.events
FROM curr FULL JOIN c ON curr.account_id = c.user_id
