SELECT seq, split_part(line, ',', 1) AS first_field, lower(split_part(line, ',', 1)) AS level_lower,
       lower(split_part(line, ',', 1)) = 'error' AS is_error,
       lower(split_part(line, ',', 1)) || '#' || CAST(seq AS VARCHAR) AS tagged
FROM log_lines
