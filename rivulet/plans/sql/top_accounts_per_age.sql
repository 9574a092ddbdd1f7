WITH cur AS (SELECT * FROM accounts QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY updated_at DESC, money DESC NULLS LAST, name DESC NULLS LAST, age DESC NULLS LAST) = 1), curr AS (SELECT * FROM cur WHERE NOT is_deleted), r AS (
  SELECT age, account_id, money,
         row_number() OVER (PARTITION BY age ORDER BY money DESC NULLS LAST, account_id) AS rank
  FROM curr WHERE age IS NOT NULL)
SELECT age, CAST(rank AS INTEGER) AS rank, account_id, money FROM r WHERE rank <= 2
