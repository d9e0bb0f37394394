-- User sessions whose latest view, click and purchase payloads are all present.
SELECT * FROM ({user_activity_sessions})
WHERE someField1 IS NOT NULL AND someField2 IS NOT NULL AND someField3 IS NOT NULL
