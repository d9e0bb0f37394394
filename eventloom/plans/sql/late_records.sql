-- Records more than 24 hours behind the largest timestamp of earlier offsets in their topic partition.
WITH r AS ({read_event_log}),
s AS (SELECT topic, "partition", "offset", "timestamp", epoch_us("timestamp") AS t,
             max(epoch_us("timestamp")) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS st FROM r)
SELECT topic, "partition", "offset", "timestamp", ((st - t) // 1000)::BIGINT AS behind_ms FROM s
WHERE st - t > 86400000000
