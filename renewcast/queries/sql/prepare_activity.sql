SELECT account_id, login_name, read_matched AS matched,
       {{each measures: coalesce(read_$name, 0) AS $name}}, source_file, exported_at
FROM (SELECT *, {{date matched}} AS read_matched, {{each measures: {{number $name}} AS read_$name}}
      FROM activity) a
WHERE list_count([a.matched, {{each measures: a.$name}}])
    = (read_matched IS NOT NULL)::INT + list_count([{{each measures: read_$name}}])
