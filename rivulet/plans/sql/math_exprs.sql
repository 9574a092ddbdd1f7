WITH cur AS (SELECT * FROM accounts QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY updated_at DESC, money DESC NULLS LAST, name DESC NULLS LAST, age DESC NULLS LAST) = 1), curr AS (SELECT * FROM cur WHERE NOT is_deleted)
SELECT account_id, CAST(trunc(money / 3) AS INTEGER) AS quotient,
       CAST(money - 3 * trunc(money / 3) AS INTEGER) AS remainder,
       money / 3.0 AS ratio, CASE WHEN money IS NULL THEN NULL ELSE greatest(money, 0) END AS nonneg
FROM curr
