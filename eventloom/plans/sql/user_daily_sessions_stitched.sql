-- User sessions per UTC day stitched across midnight with a 6-hour gap; first non-null value in start order.
WITH e AS (SELECT *, epoch_us(ts) AS t, floor(epoch_us(ts) / 86400000000)::BIGINT AS day FROM events
           WHERE event_type IN ('view', 'click', 'purchase') AND user_id IS NOT NULL AND ts IS NOT NULL),
f AS (SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY user_id, day ORDER BY t, event_id, props) <= 21600000000
                     THEN 0 ELSE 1 END AS opens FROM e),
g AS (SELECT *, sum(opens) OVER (PARTITION BY user_id, day ORDER BY t, event_id, props ROWS UNBOUNDED PRECEDING) AS sid FROM f),
p AS (SELECT user_id, min(t) AS s, max(t) AS e,
             last(props ORDER BY t, event_id, props) FILTER (event_type = 'view') AS someField1,
             last(props ORDER BY t, event_id, props) FILTER (event_type = 'click') AS someField2,
             last(props ORDER BY t, event_id, props) FILTER (event_type = 'purchase') AS someField3
      FROM g GROUP BY user_id, day, sid),
q AS (SELECT *, max(e) OVER (PARTITION BY user_id ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pe FROM p),
r AS (SELECT *, sum(CASE WHEN pe IS NULL OR s - pe > 21600000000 THEN 1 ELSE 0 END)
                OVER (PARTITION BY user_id ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS grp FROM q)
SELECT user_id, min(s) AS start_us, max(e) AS end_us, count(*) AS partials,
       first(someField1 ORDER BY s, e, someField1) FILTER (WHERE someField1 IS NOT NULL) AS someField1,
       first(someField2 ORDER BY s, e, someField2) FILTER (WHERE someField2 IS NOT NULL) AS someField2,
       first(someField3 ORDER BY s, e, someField3) FILTER (WHERE someField3 IS NOT NULL) AS someField3
FROM r GROUP BY user_id, grp
