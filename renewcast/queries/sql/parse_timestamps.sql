WITH cells AS (
    SELECT 'deals' AS table_name, column_name, cell
    FROM deals UNPIVOT INCLUDE NULLS (cell FOR column_name IN ({{each deal_dates: $name}}))
    UNION ALL
    SELECT 'opportunities', column_name, cell
    FROM opportunities UNPIVOT INCLUDE NULLS (cell FOR column_name IN ({{each opportunity_dates: $name}}))
    UNION ALL
    SELECT 'activity', 'matched', matched FROM activity)
SELECT table_name, column_name,
       CASE WHEN cell IS NULL THEN 'missing' WHEN moment IS NULL THEN 'unreadable'
            WHEN cell LIKE '%M%' THEN 'slash time' WHEN cell LIKE '%/%' THEN 'slash date'
            WHEN cell LIKE '%:%' THEN 'iso time' ELSE 'iso date'
       END AS form,
       count(*) AS n_cells, min(moment) AS earliest, max(moment) AS latest
FROM (SELECT *, {{date cell}} AS moment FROM cells) GROUP BY ALL
