-- Per session: joined rows, distinct (sessionId, ts) groups kept, rows removed.
WITH joined AS (
    SELECT c.sessionId, s.ts
    FROM session_channels c
    JOIN session_stamps s ON c.sessionId = s.sessionId
),
per_session AS (
    SELECT sessionId, count(*) AS joined_rows,
           count(DISTINCT ts) + max(CASE WHEN ts IS NULL THEN 1 ELSE 0 END) AS kept_rows
    FROM joined
    GROUP BY sessionId
)
SELECT sessionId, joined_rows, kept_rows, joined_rows - kept_rows AS removed_rows
FROM per_session
WHERE joined_rows > kept_rows
