-- Sessions of each key's order-created events alone.
WITH ev AS (SELECT * FROM ({order_events}) WHERE source = 'created'),
f AS (SELECT *, CASE WHEN t_us - lag(t_us) OVER (PARTITION BY key ORDER BY t_us, seq) <= 60000000 THEN 0 ELSE 1 END AS opens FROM ev),
g AS (SELECT *, sum(opens) OVER (PARTITION BY key ORDER BY t_us, seq ROWS UNBOUNDED PRECEDING) AS sid FROM f)
SELECT key, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events FROM g GROUP BY key, sid
