SELECT word, count(*) AS count FROM (SELECT unnest(CASE WHEN line = '' THEN [''] WHEN regexp_replace(line, '[ \t\n\x0B\f\r]+$', '') = '' THEN []::VARCHAR[] ELSE regexp_split_to_array(regexp_replace(line, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]') END) AS word FROM log_lines) GROUP BY word
