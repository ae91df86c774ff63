-- Sessions whose distinct channel rows name more than one (userId, channel) pair.
SELECT sessionId, count(*) AS pairs
FROM (SELECT DISTINCT userId, sessionId, channel FROM session_channels)
GROUP BY sessionId
HAVING count(*) > 1
