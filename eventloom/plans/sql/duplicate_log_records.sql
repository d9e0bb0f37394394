-- Log positions of any topic exported more than once, with copy counts.
SELECT topic, "partition", "offset", count(*) AS copies FROM event_log
GROUP BY topic, "partition", "offset" HAVING count(*) >= 2
