-- Per event an upsert of its session window with values after it, and a delete of the window it replaces.
WITH g AS ({order_session_rows}),
w AS (
  SELECT key, seq, t_us,
         min(t_us) OVER (PARTITION BY key, sid) AS st,
         lag(t_us) OVER (PARTITION BY key, sid ORDER BY t_us, seq) AS prev,
         max({'t': t_us, 's': seq, 'v': correlationId}) OVER wr AS cid,
         max({'t': t_us, 's': seq, 'v': field}) FILTER (WHERE source = 'created') OVER wr AS f1,
         max({'t': t_us, 's': seq, 'v': field}) FILTER (WHERE source = 'shipped') OVER wr AS f2,
         max({'t': t_us, 's': seq, 'v': field}) FILTER (WHERE source = 'invoiced') OVER wr AS f3
  FROM g WINDOW wr AS (PARTITION BY key, sid ORDER BY t_us, seq ROWS UNBOUNDED PRECEDING))
SELECT key, seq, 'upsert' AS op, make_timestamp(st) AS session_start, make_timestamp(t_us) AS session_end,
       cid.v AS correlationId, f1.v AS someField1, f2.v AS someField2, f3.v AS someField3 FROM w
UNION ALL
SELECT key, seq, 'delete', make_timestamp(st), make_timestamp(prev), NULL, NULL, NULL, NULL FROM w
WHERE prev IS NOT NULL AND NOT (st = t_us AND prev = t_us)
