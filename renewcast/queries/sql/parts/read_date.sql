-- A text cell as a timestamp, or null.
CASE WHEN TRY_CAST(regexp_extract($cell, '\d{4}') AS INT) BETWEEN 1678 AND 2261
      AND regexp_full_match($cell,
          ' *(\d{4}-\d\d-\d\d( \d\d:\d\d:[0-5]\d)?|\d\d?/\d\d?/\d{4}( \d\d?:\d\d [AP]M)?) *')
     THEN try_strptime(trim($cell, ' '),
                       ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%m/%d/%Y', '%m/%d/%Y %I:%M %p'])
END
