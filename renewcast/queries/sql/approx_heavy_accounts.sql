SELECT table_name, account_id, count(*) AS estimated_rows,
       sum(count(*)) OVER (PARTITION BY table_name)::BIGINT AS table_rows
FROM (SELECT 'deals' AS table_name, account_id FROM deals
      UNION ALL SELECT 'opportunities', account_id FROM opportunities
      UNION ALL SELECT 'activity', account_id FROM activity)
WHERE account_id IS NOT NULL
GROUP BY table_name, account_id
QUALIFY estimated_rows * 500 >= table_rows
