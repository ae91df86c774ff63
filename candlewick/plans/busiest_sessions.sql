-- The twenty sessions with the most events, ties by sessionId.
WITH joined AS (
    SELECT c.userId, c.sessionId, c.channel, s.ts
    FROM session_channels c
    JOIN session_stamps s ON c.sessionId = s.sessionId
),
kept AS (
    SELECT *, row_number() OVER (PARTITION BY sessionId, ts
                                 ORDER BY userId ASC NULLS LAST, channel ASC NULLS LAST) AS rn
    FROM joined
),
summary AS (
    SELECT userId, sessionId, channel,
           min(ts) AS session_start, max(ts) AS session_end, count(*) AS event_count
    FROM kept WHERE rn = 1
    GROUP BY userId, sessionId, channel
)
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY event_count DESC, sessionId ASC) AS INTEGER) AS rank,
           sessionId, userId, channel, event_count, session_start, session_end
    FROM summary
) WHERE rank <= 20
