-- The raw usage that had been exported a year before the reporting date.
SELECT * FROM activity WHERE exported_at <= TIMESTAMP '2022-06-15'
