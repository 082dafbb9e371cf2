-- Opportunities that have a contact, with typed dates.
SELECT * REPLACE ({{each opportunity_dates: {{date $name}} AS $name}}),
       (13 - list_count([contact_id, account_id, stage, lead_source, n_opportunities,
                         {{each opportunity_dates: o.$name}}])) / 13 AS missing_ratio
FROM opportunities o WHERE contact_id IS NOT NULL
