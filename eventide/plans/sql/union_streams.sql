-- The three raw text feeds merged.
SELECT DISTINCT seq, 'click_lines' AS source, value AS text FROM click_lines
UNION ALL SELECT DISTINCT seq, 'gauge_lines', value FROM gauge_lines
UNION ALL SELECT DISTINCT seq, 'text_lines', line FROM text_lines
