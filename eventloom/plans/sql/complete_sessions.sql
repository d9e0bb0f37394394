-- Order sessions holding an order, a shipment and an invoice event.
SELECT key, session_start, session_end, correlationId, someField1, someField2, someField3
FROM ({order_sessions}) WHERE created > 0 AND shipped > 0 AND invoiced > 0
