WITH ev AS (SELECT * FROM user_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival_seq) = 1), o AS (
  SELECT user_id, event_time,
         lead(event_time) OVER (PARTITION BY user_id ORDER BY event_time, event_id) AS nxt,
         row_number() OVER (PARTITION BY user_id ORDER BY event_time, event_id) AS cnt
  FROM ev)
SELECT user_id, (event_time + INTERVAL 9 SECOND) AT TIME ZONE 'UTC' AS alert_time, cnt AS event_count
FROM o WHERE nxt IS NULL OR nxt > event_time + INTERVAL 9 SECOND
