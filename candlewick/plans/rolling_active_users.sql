-- Distinct users active on each day and within the 7 and 30 days that end with it.
WITH joined AS (
    SELECT c.userId, s.ts,
           row_number() OVER (PARTITION BY c.sessionId, s.ts
                              ORDER BY c.userId ASC NULLS LAST, c.channel ASC NULLS LAST) AS rn
    FROM session_channels c
    JOIN session_stamps s ON c.sessionId = s.sessionId
),
active AS (
    SELECT DISTINCT userId, CAST(ts AS DATE) AS day
    FROM joined
    WHERE rn = 1 AND userId IS NOT NULL AND ts IS NOT NULL
)
SELECT d.day,
       count(DISTINCT a.userId) FILTER (a.day = d.day) AS active_1d,
       count(DISTINCT a.userId) FILTER (a.day > d.day - 7) AS active_7d,
       count(DISTINCT a.userId) AS active_30d
FROM (SELECT DISTINCT day FROM active) d
JOIN active a ON a.day > d.day - 30 AND a.day <= d.day
GROUP BY d.day
