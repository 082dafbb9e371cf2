SELECT * FROM deals d WHERE NOT EXISTS (SELECT 1 FROM deal_updates u WHERE u.deal_id = d.deal_id)
UNION ALL
SELECT {{each deal_columns: $name}}
FROM (SELECT * FROM deal_updates WHERE deal_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY deal_id ORDER BY exported_at DESC, update_id DESC) = 1)
WHERE NOT is_deleted
