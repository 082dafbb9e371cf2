-- A text cell as a number of months, or null.
TRY_CAST(regexp_extract(
    CASE WHEN lower($cell) LIKE '%membership%' OR lower($cell) LIKE '%months%'
         THEN split_part(trim($cell, ' '), ' ', 1) ELSE trim($cell, ' ') END,
    '^(\d{1,3})(\.0)?$', 1) AS INT)
* CASE WHEN lower($cell) LIKE '%membership%' THEN 12 ELSE 1 END
