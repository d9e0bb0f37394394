-- Sessions over all three order sources with per-source event counts.
SELECT key, session_start, session_end, created, shipped, invoiced FROM ({order_sessions})
