-- Weeks in which each user starts a session, counted from the user's first one.
WITH joined AS (
    SELECT c.userId, c.sessionId, s.ts,
           row_number() OVER (PARTITION BY c.sessionId, s.ts
                              ORDER BY c.userId ASC NULLS LAST, c.channel ASC NULLS LAST) AS rn
    FROM session_channels c
    JOIN session_stamps s ON c.sessionId = s.sessionId
),
starts AS (
    SELECT userId, CAST(date_trunc('week', min(ts)) AS DATE) AS week
    FROM joined
    WHERE rn = 1
    GROUP BY userId, sessionId
),
weeks AS (
    SELECT DISTINCT userId, week, min(week) OVER (PARTITION BY userId) AS cohort_week
    FROM starts
    WHERE userId IS NOT NULL AND week IS NOT NULL
),
sizes AS (SELECT cohort_week, count(DISTINCT userId) AS cohort_users FROM weeks GROUP BY cohort_week)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_later, cohort_users,
       count(*) AS active_users, count(*) / cohort_users AS retention
FROM weeks
JOIN sizes USING (cohort_week)
GROUP BY cohort_week, week, cohort_users
