-- View, click and purchase of one user chained by two 24-hour joins, the second centred on the pair.
WITH e AS (SELECT *, epoch_us(ts) AS t FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL)
SELECT a.user_id, a.event_id AS created_id, b.event_id AS shipped_id, c.event_id AS invoice_id,
       greatest(a.t, b.t, c.t) AS ts_us
FROM e a
JOIN e b ON b.user_id = a.user_id AND abs(b.t - a.t) <= 86400000000
JOIN e c ON c.user_id = a.user_id AND abs(c.t - greatest(a.t, b.t)) <= 86400000000
WHERE a.event_type = 'view' AND b.event_type = 'click' AND c.event_type = 'purchase'
