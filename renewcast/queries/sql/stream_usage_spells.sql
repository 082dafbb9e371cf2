-- uses: prepare_activity
WITH marked AS (
    SELECT account_id, matched, responses,
           matched - INTERVAL 90 DAY >= lag(matched) OVER (PARTITION BY account_id ORDER BY matched)
               AS after_gap
    FROM prepare_activity WHERE account_id IS NOT NULL AND matched IS NOT NULL AND responses > 0)
SELECT account_id, min(matched) AS first_matched, max(matched) AS last_matched, count(*) AS n_rows,
       sum(responses) AS responses, last_matched + INTERVAL 90 DAY <= TIMESTAMP '2023-06-15' AS has_ended
FROM (SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY account_id ORDER BY matched) AS spell
      FROM marked)
GROUP BY account_id, spell
