SELECT 'log' AS source, seq, received_at AT TIME ZONE 'UTC' AS received_at, line FROM log_lines
UNION ALL
SELECT 'changelog', seq, received_at AT TIME ZONE 'UTC', line FROM changelog_lines
