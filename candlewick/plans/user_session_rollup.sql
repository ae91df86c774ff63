-- Per user: sessions, events, distinct channels, first start and last end.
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
SELECT userId, count(*) AS sessions, sum(event_count) AS events, count(DISTINCT channel) AS channels,
       min(session_start) AS first_start, max(session_end) AS last_end
FROM summary
GROUP BY userId
