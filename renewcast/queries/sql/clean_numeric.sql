WITH spellings AS (
    SELECT measure, raw_text, count(*) AS n_cells,
           regexp_replace(raw_text, '[^\pL\pN_]', '', 'g') AS stripped
    FROM activity UNPIVOT INCLUDE NULLS (raw_text FOR measure IN ({{each measures: $name}}))
    GROUP BY ALL)
SELECT measure, raw_text, n_cells,
       if(raw_text IS NULL, 0, {{number raw_text}}) AS number_value,
       CASE WHEN raw_text IS NULL THEN 0
            WHEN regexp_full_match(stripped, '\d{1,18}') THEN stripped::BIGINT END AS stripped_value,
       number_value IS DISTINCT FROM stripped_value AS differs
FROM spellings
