WITH ev AS (SELECT * FROM user_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival_seq) = 1)
SELECT event_type,
       make_timestamp((epoch_us(event_time) // 3600000000) * 3600000000) AS window_start,
       make_timestamp((epoch_us(event_time) // 3600000000 + 1) * 3600000000) AS window_end,
       count(*) AS events, sum(amount_cents) AS amount_cents
FROM ev GROUP BY 1, 2, 3
