-- The three order topics of the log, each (topic, partition, offset) once.
SELECT DISTINCT topic, "partition", "offset", "timestamp", "key", "value" FROM event_log
WHERE topic IN ('order-created', 'order-shipped', 'order-invoiced')
