-- One combined record per key and 60-second session over the three order sources.
WITH ev AS ({order_events}),
f AS (SELECT *, CASE WHEN t_us - lag(t_us) OVER (PARTITION BY key ORDER BY t_us, seq) <= 60000000 THEN 0 ELSE 1 END AS opens FROM ev),
g AS (SELECT *, sum(opens) OVER (PARTITION BY key ORDER BY t_us, seq ROWS UNBOUNDED PRECEDING) AS sid FROM f)
SELECT key, min(ts) AS session_start, max(ts) AS session_end,
       last(correlationId ORDER BY t_us, seq) AS correlationId,
       last(field ORDER BY t_us, seq) FILTER (source = 'created') AS someField1,
       last(field ORDER BY t_us, seq) FILTER (source = 'shipped') AS someField2,
       last(field ORDER BY t_us, seq) FILTER (source = 'invoiced') AS someField3,
       count(*) FILTER (source = 'created') AS created,
       count(*) FILTER (source = 'shipped') AS shipped,
       count(*) FILTER (source = 'invoiced') AS invoiced
FROM g GROUP BY key, sid
