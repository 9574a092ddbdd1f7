WITH t AS (SELECT epoch_us(received_at) // 1000000 AS sec, unnest(CASE WHEN line = '' THEN [''] WHEN regexp_replace(line, '[ \t\n\x0B\f\r]+$', '') = '' THEN []::VARCHAR[] ELSE regexp_split_to_array(regexp_replace(line, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]') END) AS word FROM log_lines),
w AS (SELECT sec - o AS start_s, word FROM t, range(0, 5) AS r(o))
SELECT make_timestamp(start_s * 1000000) AS window_start, make_timestamp((start_s + 5) * 1000000) AS window_end,
       word, count(*) AS count
FROM w GROUP BY 1, 2, 3
