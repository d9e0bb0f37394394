-- Order, shipment and invoice combined by two chained 60-second interval joins on key.
WITH a AS (SELECT DISTINCT * FROM created_events WHERE key IS NOT NULL),
     b AS (SELECT DISTINCT * FROM shipped_events WHERE key IS NOT NULL),
     c AS (SELECT DISTINCT * FROM invoice_events WHERE key IS NOT NULL)
SELECT a.key, a.seq AS created_seq, b.seq AS shipped_seq, c.seq AS invoice_seq, a.correlationId,
       a.someField1, b.someField2, c.someField3, greatest(a.ts, b.ts, c.ts) AS ts
FROM a JOIN b ON a.key = b.key AND abs(epoch_us(b.ts) - epoch_us(a.ts)) <= 60000000
       JOIN c ON c.key = a.key AND abs(epoch_us(c.ts) - epoch_us(greatest(a.ts, b.ts))) <= 60000000
