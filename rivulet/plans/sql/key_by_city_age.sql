WITH cur AS (SELECT * FROM accounts QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY updated_at DESC, money DESC NULLS LAST, name DESC NULLS LAST, age DESC NULLS LAST) = 1), curr AS (SELECT * FROM cur WHERE NOT is_deleted)
SELECT address.city || '_' || CAST(age AS VARCHAR) AS key, count(*) AS accounts
FROM curr WHERE address.city IS NOT NULL AND age IS NOT NULL GROUP BY 1
