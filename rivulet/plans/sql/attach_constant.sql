WITH cur AS (SELECT * FROM accounts QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY updated_at DESC, money DESC NULLS LAST, name DESC NULLS LAST, age DESC NULLS LAST) = 1), curr AS (SELECT * FROM cur WHERE NOT is_deleted)
SELECT l.seq, l.line || ' : 4242_' || curr.name AS out
FROM log_lines l JOIN curr ON curr.account_id = 4242
