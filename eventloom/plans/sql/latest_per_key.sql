-- All events of a key folded into the latest value per source and the latest time.
WITH ev AS ({order_events})
SELECT key, last(correlationId ORDER BY t_us, seq) AS correlationId,
       last(field ORDER BY t_us, seq) FILTER (source = 'created') AS someField1,
       last(field ORDER BY t_us, seq) FILTER (source = 'shipped') AS someField2,
       last(field ORDER BY t_us, seq) FILTER (source = 'invoiced') AS someField3,
       max(ts) AS last_ts
FROM ev GROUP BY key
