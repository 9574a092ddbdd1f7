WITH ev AS (SELECT * FROM user_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival_seq) = 1), s AS (
  SELECT *, event_type = 'purchase' AS is_marker,
         coalesce(sum(CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END) OVER (
           ORDER BY arrival_seq, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS seg
  FROM ev),
m AS (SELECT seg, event_id FROM s WHERE is_marker),
p AS (SELECT seg, count(*) AS n, string_agg(event_type || ' ', '' ORDER BY arrival_seq, event_id) AS path
      FROM s WHERE NOT is_marker GROUP BY seg)
SELECT m.event_id, CAST(p.n AS INTEGER) AS segment_size, p.path FROM m JOIN p USING (seg)
