-- Joined session events with repeated (sessionId, ts) pairs removed.
WITH joined AS (
    SELECT c.userId, c.sessionId, c.channel, s.ts
    FROM session_channels c
    JOIN session_stamps s ON c.sessionId = s.sessionId
),
kept AS (
    SELECT *, row_number() OVER (PARTITION BY sessionId, ts
                                 ORDER BY userId ASC NULLS LAST, channel ASC NULLS LAST) AS rn
    FROM joined
)
SELECT userId, sessionId, channel, ts FROM kept WHERE rn = 1
