-- Day partials of order sessions stitched across midnight; first non-null value by (start, end, value).
WITH p AS ({day_partials}),
q AS (SELECT *, max(e) OVER (PARTITION BY key ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pe FROM p),
r AS (SELECT *, sum(CASE WHEN pe IS NULL OR s - pe > 60000000 THEN 1 ELSE 0 END)
                OVER (PARTITION BY key ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS g FROM q)
SELECT key, make_timestamp(min(s)) AS session_start, make_timestamp(max(e)) AS session_end, count(*) AS partials,
       first(correlationId ORDER BY s, e, correlationId) FILTER (WHERE correlationId IS NOT NULL) AS correlationId,
       first(someField1 ORDER BY s, e, someField1) FILTER (WHERE someField1 IS NOT NULL) AS someField1,
       first(someField2 ORDER BY s, e, someField2) FILTER (WHERE someField2 IS NOT NULL) AS someField2,
       first(someField3 ORDER BY s, e, someField3) FILTER (WHERE someField3 IS NOT NULL) AS someField3
FROM r GROUP BY key, g
