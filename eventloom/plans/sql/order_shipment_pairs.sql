-- Each order-created event paired with every shipment of its key within 60 s either way.
WITH a AS (SELECT DISTINCT * FROM created_events WHERE key IS NOT NULL),
     b AS (SELECT DISTINCT * FROM shipped_events WHERE key IS NOT NULL)
SELECT a.key, a.seq AS created_seq, b.seq AS shipped_seq, a.correlationId, a.someField1, b.someField2,
       greatest(a.ts, b.ts) AS ts
FROM a JOIN b ON a.key = b.key AND abs(epoch_us(b.ts) - epoch_us(a.ts)) <= 60000000
