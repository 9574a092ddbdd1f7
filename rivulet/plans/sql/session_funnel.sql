WITH ev AS (SELECT DISTINCT ON (event_id) * FROM user_events),
timed AS (SELECT *, lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time, event_id) AS before FROM ev),
s AS (SELECT *, count_if(before IS NULL OR event_time - before > INTERVAL 9 SECOND) OVER (PARTITION BY user_id ORDER BY event_time, event_id) AS session FROM timed),
v AS (SELECT user_id, session, min((event_time, event_id)) AS at FROM s WHERE event_type = 'view' GROUP BY ALL),
c AS (SELECT s.user_id, s.session, min((event_time, event_id)) AS at FROM s JOIN v USING (user_id, session)
      WHERE event_type = 'cart_add' AND (event_time, event_id) > v.at GROUP BY ALL),
b AS (SELECT DISTINCT s.user_id, s.session FROM s JOIN c USING (user_id, session)
      WHERE event_type = 'purchase' AND (event_time, event_id) > c.at),
began AS (SELECT s.user_id, s.session, channel, event_time FROM s
          QUALIFY row_number() OVER (PARTITION BY s.user_id, s.session ORDER BY event_time, event_id) = 1)
SELECT channel, date_trunc('hour', event_time) AS hour, count(*) AS sessions, count(v.at) AS viewed, count(c.at) AS carted, count(b.user_id) AS bought
FROM began LEFT JOIN v USING (user_id, session) LEFT JOIN c USING (user_id, session) LEFT JOIN b USING (user_id, session)
GROUP BY ALL
