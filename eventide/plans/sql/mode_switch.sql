-- Each text record with the mode chosen by the latest earlier mode control.
WITH t AS (SELECT DISTINCT seq, line FROM text_lines WHERE line IS NOT NULL),
c AS (SELECT DISTINCT seq, value FROM control_lines WHERE channel = 'mode'),
j AS (SELECT t.*, (SELECT coalesce(c.value = '1', false) FROM c WHERE c.seq < t.seq ORDER BY c.seq DESC LIMIT 1) AS m FROM t)
SELECT seq, CASE WHEN m THEN 'mode1' ELSE 'default' END AS mode, line FROM j
