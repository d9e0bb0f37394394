-- Each user's view paired with every click of the same user within 24 hours either way.
WITH e AS (SELECT *, epoch_us(ts) AS t FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL)
SELECT a.user_id, a.event_id AS view_id, b.event_id AS click_id, greatest(a.t, b.t) AS ts_us
FROM e a JOIN e b ON b.user_id = a.user_id AND abs(b.t - a.t) <= 86400000000
WHERE a.event_type = 'view' AND b.event_type = 'click'
