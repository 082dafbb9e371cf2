-- uses: prepare_opportunities, prepare_periods
WITH found AS (
    SELECT *, count(*) AS n_rows
    FROM (SELECT 'src' AS family, lead_source AS category FROM prepare_opportunities
          UNION ALL SELECT 'stage', dropoff_stage FROM prepare_opportunities
          UNION ALL SELECT 'term', term_band FROM prepare_periods WHERE term_band IS NOT NULL)
    GROUP BY ALL),
expected AS (
    SELECT DISTINCT split_part(column_name, '_', 1) AS family, title AS category, true AS listed
    FROM column_reference
    WHERE starts_with(column_name, 'src_') OR starts_with(column_name, 'stage_')
       OR starts_with(column_name, 'term_'))
SELECT family, category,
       CASE WHEN found.n_rows IS NULL THEN 'missing' WHEN listed THEN 'ok' ELSE 'unexpected' END AS verdict,
       coalesce(found.n_rows, 0) AS n_rows
FROM found FULL JOIN expected USING (family, category)
