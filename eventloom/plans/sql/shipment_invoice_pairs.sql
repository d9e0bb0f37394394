-- Each shipment paired with every invoice of its key within 60 s either way.
WITH b AS (SELECT DISTINCT * FROM shipped_events WHERE key IS NOT NULL),
     c AS (SELECT DISTINCT * FROM invoice_events WHERE key IS NOT NULL)
SELECT b.key, b.seq AS shipped_seq, c.seq AS invoice_seq, b.correlationId, b.someField2, c.someField3,
       greatest(b.ts, c.ts) AS ts
FROM b JOIN c ON b.key = c.key AND abs(epoch_us(c.ts) - epoch_us(b.ts)) <= 60000000
