WITH ev AS (SELECT DISTINCT ON (event_id) * FROM user_events),
timed AS (SELECT *, lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time, event_id) AS before FROM ev),
s AS (SELECT *, count_if(before IS NULL OR event_time - before > INTERVAL 9 SECOND) OVER (PARTITION BY user_id ORDER BY event_time, event_id) AS session FROM timed),
bought AS (SELECT user_id, session, max((event_time, event_id)) AS last FROM s WHERE event_type = 'purchase' GROUP BY ALL)
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS events,
       count_if(event_type = 'purchase') AS purchases, sum(amount_cents) FILTER (event_type = 'purchase')::BIGINT AS purchase_cents,
       coalesce(bool_or(event_type = 'cart_add' AND (last IS NULL OR (event_time, event_id) > last)), false) AS abandoned_cart
FROM s LEFT JOIN bought USING (user_id, session)
GROUP BY user_id, session
