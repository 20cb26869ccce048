WITH clicks AS (
    SELECT DISTINCT seq, user_name, ts, floor(ts / 86400000.0)::BIGINT AS day, split_part(url, '?', 1) AS page
    FROM pageviews WHERE user_name IS NOT NULL AND url IS NOT NULL
), one AS (
    SELECT day, user_name, min((ts, seq)) AS at FROM clicks WHERE page LIKE '/item/%' GROUP BY ALL
), two AS (
    SELECT c.day, c.user_name, min((ts, seq)) AS at
    FROM clicks c JOIN one p ON c.day = p.day AND c.user_name = p.user_name AND (ts, seq) > p.at
    WHERE page = '/basket' GROUP BY ALL
), three AS (
    SELECT c.day, c.user_name, min((ts, seq)) AS at
    FROM clicks c JOIN two p ON c.day = p.day AND c.user_name = p.user_name AND (ts, seq) > p.at
    WHERE page = '/checkout' GROUP BY ALL
), four AS (
    SELECT c.day, c.user_name, min((ts, seq)) AS at
    FROM clicks c JOIN three p ON c.day = p.day AND c.user_name = p.user_name AND (ts, seq) > p.at
    WHERE page = '/checkout/confirm' GROUP BY ALL
), reached AS (
    SELECT day, 1 AS stage FROM one UNION ALL SELECT day, 2 FROM two
    UNION ALL SELECT day, 3 FROM three UNION ALL SELECT day, 4 FROM four
)
SELECT d.day, s.stage::INT AS stage, count(r.day) AS users
FROM (SELECT DISTINCT day FROM clicks) d CROSS JOIN range(1, 5) s(stage)
LEFT JOIN reached r ON r.day = d.day AND r.stage = s.stage
GROUP BY ALL
