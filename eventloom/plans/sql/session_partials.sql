-- Distinct partial session records in microseconds.
SELECT DISTINCT key, epoch_us(session_start) AS s, epoch_us(session_end) AS e, load_day,
       correlationId, someField1, someField2, someField3 FROM session_partials
