-- Row counts of the two raw session tables.
SELECT 'session_channels' AS table_name, count(*) AS row_count FROM session_channels
UNION ALL
SELECT 'session_stamps' AS table_name, count(*) AS row_count FROM session_stamps
