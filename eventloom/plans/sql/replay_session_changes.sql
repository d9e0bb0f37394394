-- The session table a changelog describes: per (key, start, end) the change with the largest change_seq decides.
WITH l AS (
  SELECT key, session_start, session_end,
         arg_max({'op': op, 'c': correlationId, 'f1': someField1, 'f2': someField2, 'f3': someField3}, change_seq) AS x
  FROM session_changes GROUP BY key, session_start, session_end)
SELECT key, session_start, session_end, x.c AS correlationId, x.f1 AS someField1, x.f2 AS someField2, x.f3 AS someField3
FROM l WHERE x.op = 'upsert'
