-- Cleaned order events with their 60-second session number per key.
WITH ev AS ({order_events}),
f AS (SELECT *, CASE WHEN t_us - lag(t_us) OVER (PARTITION BY key ORDER BY t_us, seq) <= 60000000 THEN 0 ELSE 1 END AS opens FROM ev)
SELECT *, sum(opens) OVER (PARTITION BY key ORDER BY t_us, seq ROWS UNBOUNDED PRECEDING) AS sid FROM f
