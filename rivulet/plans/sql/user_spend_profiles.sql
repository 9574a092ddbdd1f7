WITH e AS (SELECT DISTINCT event_id, arrival_seq, user_id, amount_cents FROM user_events WHERE amount_cents IS NOT NULL),
n AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY arrival_seq, event_id) AS i, count(*) OVER (PARTITION BY user_id) AS n FROM e)
SELECT user_id, max(n) AS amounts, sum(amount_cents)::BIGINT AS total_cents,
       CASE WHEN max(n) >= 3 THEN trunc(sum(amount_cents) FILTER (i > n - n % 3 - 3 AND i <= n - n % 3) / 3)::BIGINT END AS last_avg_cents,
       (max(n) % 3)::INT AS open_amounts, coalesce(sum(amount_cents) FILTER (i > n - n % 3), 0)::BIGINT AS open_cents
FROM n GROUP BY user_id
