-- Per channel: sessions, distinct users, events and mean session length in seconds.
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
SELECT channel, count(*) AS sessions, count(DISTINCT userId) AS users, sum(event_count) AS events,
       avg(CASE WHEN session_start IS NOT NULL
                THEN date_diff('microsecond', session_start, session_end) / 1000000.0 END) AS avg_duration_s
FROM summary
GROUP BY channel
