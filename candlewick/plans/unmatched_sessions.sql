-- Session ids the inner join drops: in one table only, or NULL.
WITH c AS (SELECT sessionId, count(*) AS n FROM session_channels WHERE sessionId IS NOT NULL GROUP BY sessionId),
     s AS (SELECT sessionId, count(*) AS n FROM session_stamps WHERE sessionId IS NOT NULL GROUP BY sessionId)
SELECT 'no_stamps' AS side, c.sessionId, c.n AS rows FROM c
WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.sessionId = c.sessionId)
UNION ALL
SELECT 'no_channel' AS side, s.sessionId, s.n AS rows FROM s
WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.sessionId = s.sessionId)
UNION ALL
SELECT 'null_in_channels' AS side, NULL AS sessionId, count(*) AS rows FROM session_channels
WHERE sessionId IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'null_in_stamps' AS side, NULL AS sessionId, count(*) AS rows FROM session_stamps
WHERE sessionId IS NULL HAVING count(*) > 0
