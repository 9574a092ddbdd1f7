WITH v AS (SELECT DISTINCT ON (account_id, updated_at) * FROM accounts
           ORDER BY account_id, updated_at, money DESC NULLS LAST, name DESC NULLS LAST, age DESC NULLS LAST, is_deleted),
n AS (SELECT *, lead(updated_at) OVER (PARTITION BY account_id ORDER BY updated_at) AS valid_to FROM v)
SELECT account_id, name, age, money, updated_at AS valid_from, valid_to FROM n WHERE NOT is_deleted
