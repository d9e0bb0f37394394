-- For each user session with a 6-hour gap, the latest view, click and purchase payloads.
WITH e AS (SELECT *, epoch_us(ts) AS t FROM events
           WHERE event_type IN ('view', 'click', 'purchase') AND user_id IS NOT NULL AND ts IS NOT NULL),
f AS (SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY user_id ORDER BY t, event_id, props) <= 21600000000
                     THEN 0 ELSE 1 END AS opens FROM e),
g AS (SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY t, event_id, props ROWS UNBOUNDED PRECEDING) AS sid FROM f)
SELECT user_id, min(t) AS start_us, max(t) AS end_us,
       last(props ORDER BY t, event_id, props) FILTER (event_type = 'view') AS someField1,
       last(props ORDER BY t, event_id, props) FILTER (event_type = 'click') AS someField2,
       last(props ORDER BY t, event_id, props) FILTER (event_type = 'purchase') AS someField3
FROM g GROUP BY user_id, sid
