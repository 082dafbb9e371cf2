-- The usage that had been exported before New Year.
SELECT * FROM activity WHERE exported_at < TIMESTAMP '2023-01-01'
