-- Order sessions lacking an event of at least one source, with presence flags.
SELECT key, session_start, session_end, created > 0 AS has_created, shipped > 0 AS has_shipped,
       invoiced > 0 AS has_invoice, correlationId, someField1, someField2, someField3
FROM ({order_sessions}) WHERE created = 0 OR shipped = 0 OR invoiced = 0
