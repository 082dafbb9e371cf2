-- The raw opportunities that existed, and were not still open, a year before the reporting date.
SELECT * FROM opportunities
WHERE {{date created}} <= TIMESTAMP '2022-06-15'
  AND coalesce({{date disposition_date}} <= TIMESTAMP '2022-06-15', true)
