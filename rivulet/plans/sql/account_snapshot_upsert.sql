SELECT account_id, name, age, money, updated_at AT TIME ZONE 'UTC' AS updated_at
FROM accounts WHERE NOT is_deleted
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY updated_at DESC, money DESC NULLS LAST,
                                                          name DESC NULLS LAST, age DESC NULLS LAST) = 1
