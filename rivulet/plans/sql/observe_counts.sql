SELECT count(*) AS lines, sum(len(CASE WHEN line = '' THEN [''] WHEN regexp_replace(line, '[ \t\n\x0B\f\r]+$', '') = '' THEN []::VARCHAR[] ELSE regexp_split_to_array(regexp_replace(line, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]') END))::BIGINT AS words FROM log_lines
