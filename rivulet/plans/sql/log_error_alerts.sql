WITH m AS (SELECT date_trunc('minute', received_at) AS w, count(*) AS lines,
                  count_if(contains(line, ',') AND lower(string_split(line, ',')[1]) = 'error') AS errors FROM log_lines GROUP BY ALL),
e AS (SELECT m.w, any_value(m.lines) AS lines, any_value(m.errors) AS errors,
             coalesce(sum(b.lines), 0)::BIGINT AS earlier_lines, coalesce(sum(b.errors), 0)::BIGINT AS earlier_errors
      FROM m LEFT JOIN m b ON b.w < m.w AND b.w >= m.w - INTERVAL 60 MINUTE GROUP BY m.w)
SELECT w AS window_start, w + INTERVAL 1 MINUTE AS window_end, lines, errors, earlier_lines, earlier_errors,
       errors * earlier_lines > 2 * earlier_errors * lines AS alert
FROM e
