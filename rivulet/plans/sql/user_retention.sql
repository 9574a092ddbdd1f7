WITH h AS (SELECT DISTINCT user_id, date_trunc('hour', event_time) AS hour FROM user_events),
c AS (SELECT *, min(hour) OVER (PARTITION BY user_id) AS cohort FROM h),
n AS (SELECT cohort, count(DISTINCT user_id) AS cohort_users FROM c GROUP BY ALL)
SELECT cohort, date_diff('hour', cohort, hour)::INT AS hours_later, cohort_users, count(*) AS active_users
FROM c JOIN n USING (cohort) GROUP BY ALL
