WITH cells AS (
    SELECT 'deals' AS table_name, column_name, value
    FROM deals UNPIVOT (value FOR column_name IN (membership_type, membership_length, area_1))
    UNION ALL
    SELECT 'opportunities', column_name, value
    FROM opportunities UNPIVOT (value FOR column_name IN (stage, lead_source))
    UNION ALL
    SELECT 'activity', 'account_id', account_id FROM activity WHERE account_id IS NOT NULL)
SELECT *, n_rows / sum(n_rows) OVER (PARTITION BY table_name, column_name) AS share,
       printf('%.2f%%', share * 100) AS percent_text,
       row_number() OVER (PARTITION BY table_name, column_name ORDER BY n_rows DESC, value) AS value_rank
FROM (SELECT *, count(*) AS n_rows FROM cells GROUP BY ALL)
