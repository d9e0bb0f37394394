-- Order sessions computed from each UTC day's events alone.
WITH ev AS (SELECT *, floor(t_us / 86400000000)::BIGINT AS day FROM ({order_events})),
f AS (SELECT *, CASE WHEN t_us - lag(t_us) OVER (PARTITION BY key, day ORDER BY t_us, seq) <= 60000000 THEN 0 ELSE 1 END AS opens FROM ev),
g AS (SELECT *, sum(opens) OVER (PARTITION BY key, day ORDER BY t_us, seq ROWS UNBOUNDED PRECEDING) AS sid FROM f)
SELECT key, min(t_us) AS s, max(t_us) AS e,
       last(correlationId ORDER BY t_us, seq) AS correlationId,
       last(field ORDER BY t_us, seq) FILTER (source = 'created') AS someField1,
       last(field ORDER BY t_us, seq) FILTER (source = 'shipped') AS someField2,
       last(field ORDER BY t_us, seq) FILTER (source = 'invoiced') AS someField3
FROM g GROUP BY key, day, sid
