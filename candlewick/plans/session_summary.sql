-- One row per session present in both raw tables: join every channel row to every
-- stamp, keep one joined row per (sessionId, ts) -- smallest userId, then channel,
-- NULLs last -- and roll the kept rows up.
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
SELECT userId, sessionId, channel,
       min(ts) AS session_start, max(ts) AS session_end, count(*) AS event_count
FROM kept
WHERE rn = 1
GROUP BY userId, sessionId, channel
