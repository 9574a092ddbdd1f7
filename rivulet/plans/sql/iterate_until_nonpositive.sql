WITH cur AS (SELECT * FROM accounts QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY updated_at DESC, money DESC NULLS LAST, name DESC NULLS LAST, age DESC NULLS LAST) = 1), curr AS (SELECT * FROM cur WHERE NOT is_deleted)
SELECT account_id, CASE WHEN money > 0 THEN 0 ELSE money - 1 END::BIGINT AS final,
       CASE WHEN money > 0 THEN money ELSE 1 END::BIGINT AS rounds
FROM curr WHERE money IS NOT NULL
