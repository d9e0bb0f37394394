-- Changelog of the 6-hour user session table: one upsert per row and deletes of superseded windows.
WITH e AS (SELECT *, epoch_us(ts) AS t FROM events
           WHERE event_type IN ('view', 'click', 'purchase') AND user_id IS NOT NULL AND ts IS NOT NULL),
f AS (SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY user_id ORDER BY t, event_id, props) <= 21600000000
                     THEN 0 ELSE 1 END AS opens FROM e),
g AS (SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY t, event_id, props ROWS UNBOUNDED PRECEDING) AS sid FROM f),
w AS (
  SELECT user_id, event_id, t,
         min(t) OVER (PARTITION BY user_id, sid) AS st,
         lag(t) OVER (PARTITION BY user_id, sid ORDER BY t, event_id, props) AS prev,
         max({'t': t, 'i': event_id, 'p': props, 'v': props}) FILTER (WHERE event_type = 'view') OVER wr AS f1,
         max({'t': t, 'i': event_id, 'p': props, 'v': props}) FILTER (WHERE event_type = 'click') OVER wr AS f2,
         max({'t': t, 'i': event_id, 'p': props, 'v': props}) FILTER (WHERE event_type = 'purchase') OVER wr AS f3
  FROM g WINDOW wr AS (PARTITION BY user_id, sid ORDER BY t, event_id, props ROWS UNBOUNDED PRECEDING))
SELECT user_id, event_id, 'upsert' AS op, st AS start_us, t AS end_us, f1.v AS someField1, f2.v AS someField2,
       f3.v AS someField3 FROM w
UNION ALL
SELECT user_id, event_id, 'delete', st, prev, NULL, NULL, NULL FROM w
WHERE prev IS NOT NULL AND NOT (st = t AND prev = t)
