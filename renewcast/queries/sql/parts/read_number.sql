-- A text cell as a number, or null.
TRY_CAST(regexp_extract(regexp_replace($cell, '[, %$]', '', 'g'), '^-?\d{1,15}(\.\d+)?$') AS DOUBLE)
