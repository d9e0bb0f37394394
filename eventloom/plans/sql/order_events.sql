-- Cleaned order events of the three sources: copies of one seq once, null keys dropped.
SELECT DISTINCT source, seq, key, ts, epoch_us(ts) AS t_us, correlationId, field FROM (
  SELECT 'created' AS source, seq, key, ts, correlationId, someField1 AS field FROM created_events
  UNION ALL SELECT 'shipped', seq, key, ts, correlationId, someField2 FROM shipped_events
  UNION ALL SELECT 'invoiced', seq, key, ts, correlationId, someField3 FROM invoice_events
) WHERE key IS NOT NULL
