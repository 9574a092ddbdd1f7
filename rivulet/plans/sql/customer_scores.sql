WITH a AS (SELECT DISTINCT ON (account_id) account_id, is_deleted FROM accounts
           ORDER BY account_id, updated_at DESC, money DESC NULLS LAST, name DESC NULLS LAST, age DESC NULLS LAST, is_deleted),
e AS (SELECT DISTINCT event_id, user_id, event_time, amount_cents FROM user_events WHERE event_type = 'purchase'),
c AS (SELECT user_id, max(event_time) AS last_purchase, count(*) AS purchases, coalesce(sum(amount_cents), 0)::BIGINT AS total_cents
      FROM e JOIN a ON account_id = user_id AND NOT is_deleted GROUP BY user_id)
SELECT *, (1 + (rank() OVER (ORDER BY last_purchase) - 1) * 5 // count(*) OVER ())::INT AS recency,
       (1 + (rank() OVER (ORDER BY purchases) - 1) * 5 // count(*) OVER ())::INT AS frequency,
       (1 + (rank() OVER (ORDER BY total_cents) - 1) * 5 // count(*) OVER ())::INT AS monetary
FROM c
