-- Partial sessions stitched with a 60 s gap; last non-null value per field by (start, load_day, end, value).
WITH p AS ({session_partials}),
q AS (SELECT *, max(e) OVER (PARTITION BY key ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pe FROM p),
r AS (SELECT *, sum(CASE WHEN pe IS NULL OR s - pe > 60000000 THEN 1 ELSE 0 END)
                OVER (PARTITION BY key ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS g FROM q)
SELECT key, make_timestamp(min(s)) AS session_start, make_timestamp(max(e)) AS session_end, count(*) AS partials,
       last(correlationId ORDER BY s, load_day, e, correlationId) FILTER (WHERE correlationId IS NOT NULL) AS correlationId,
       last(someField1 ORDER BY s, load_day, e, someField1) FILTER (WHERE someField1 IS NOT NULL) AS someField1,
       last(someField2 ORDER BY s, load_day, e, someField2) FILTER (WHERE someField2 IS NOT NULL) AS someField2,
       last(someField3 ORDER BY s, load_day, e, someField3) FILTER (WHERE someField3 IS NOT NULL) AS someField3
FROM r GROUP BY key, g
