WITH p AS (SELECT DISTINCT event_id, event_time, amount_cents FROM user_events
           WHERE event_type = 'purchase' AND amount_cents IS NOT NULL),
r AS (SELECT currency, rowtime, max(rate) AS rate,
             lead(rowtime) OVER (PARTITION BY currency ORDER BY rowtime) AS until FROM rate_history GROUP BY currency, rowtime)
SELECT currency, date_trunc('hour', event_time) AS window_start, date_trunc('hour', event_time) + INTERVAL 1 HOUR AS window_end,
       count(*) AS purchases, sum(amount_cents * rate)::BIGINT AS value
FROM p JOIN r ON event_time >= rowtime AND (until IS NULL OR event_time < until)
GROUP BY ALL
