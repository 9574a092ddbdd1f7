SELECT channel, count(DISTINCT user_id) AS users, count(DISTINCT event_id) AS events
FROM user_events GROUP BY channel
