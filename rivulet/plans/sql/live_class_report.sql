WITH s AS (SELECT DISTINCT ON (arrival_seq) *, time_bucket(INTERVAL 5 SECOND, event_time, TIMESTAMP '1970-01-01') AS w FROM score_events),
l AS (SELECT class_id, time_bucket(INTERVAL 5 SECOND, event_time, TIMESTAMP '1970-01-01') AS w,
             list_sort(list(DISTINCT label)) AS labels FROM class_labels WHERE label IS NOT NULL GROUP BY ALL),
r AS (SELECT class_id, w, count(*) AS score_rows, sum(score) AS score_sum, avg(score) AS avg_score FROM s GROUP BY ALL)
SELECT class_id, w AS window_start, w + INTERVAL 5 SECOND AS window_end, score_rows, score_sum, avg_score, coalesce(labels, []) AS labels
FROM r LEFT JOIN l USING (class_id, w)
