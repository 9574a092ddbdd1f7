WITH ev AS (SELECT * FROM user_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival_seq) = 1),
s AS (
  SELECT *, coalesce(sum(CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END) OVER (
              PARTITION BY user_id, channel ORDER BY arrival_seq, event_id
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS seg
  FROM ev WHERE channel IS NOT NULL),
n AS (SELECT user_id, channel, seg, count(*) FILTER (WHERE event_type <> 'purchase') AS path_length
      FROM s GROUP BY 1, 2, 3),
pu AS (SELECT s.event_id, s.user_id, s.channel, s.event_time, n.path_length, s.seg AS earlier
       FROM s JOIN n USING (user_id, channel, seg) WHERE s.event_type = 'purchase'),
r AS (
  SELECT pu.*, c.max_purchase_path_length AS max_path, c.history_purchase_times AS min_history,
         row_number() OVER (PARTITION BY pu.event_id ORDER BY c.updated_at DESC, c.max_purchase_path_length DESC NULLS LAST,
                                                          c.history_purchase_times DESC NULLS LAST) AS rn
  FROM pu LEFT JOIN purchase_config c ON c.channel = pu.channel AND c.updated_at <= pu.event_time)
SELECT event_id, user_id, channel, event_time AT TIME ZONE 'UTC' AS event_time, CAST(path_length AS INTEGER) AS path_length,
       CAST(earlier AS INTEGER) AS earlier_purchases, max_path, min_history,
       path_length > max_path AS long_path, earlier >= min_history AS repeat_buyer
FROM r WHERE rn = 1
