-- First matching user list wins; every click rendered as labelled text.
WITH r AS (SELECT DISTINCT seq, user_name, url, ts FROM pageviews),
x AS (SELECT *, CASE WHEN user_name IN ('guest') THEN 'ds1' WHEN user_name IN ('GUEST', ' guest') THEN 'ds2'
                     ELSE 'main' END AS route FROM r)
SELECT seq, route, route || '> Event(user=' || coalesce(user_name, 'null') || ', url=' || coalesce(url, 'null')
       || ', ts=' || coalesce(ts::VARCHAR, 'null') || ')' AS line FROM x
