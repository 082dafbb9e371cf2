WITH patterns AS (
    SELECT 'deals' AS table_name,
           ['deal_id', 'account_id', 'opportunity_id', 'activated', 'membership_type',
            'membership_length', 'installments', 'area_1'] AS checked,
           [deal_id, account_id, opportunity_id, activated, membership_type,
            membership_length, installments, area_1] AS cells
    FROM deals
    UNION ALL
    SELECT 'opportunities',
           ['contact_id', 'account_id', 'created', 'stage', 'lead_source', 'review_set',
            'review_completed', 'meeting_set', 'order_date', 'disposition_date',
            'meeting_completed', 'meeting_time', 'n_opportunities'],
           [contact_id, account_id, created, stage, lead_source, review_set,
            review_completed, meeting_set, order_date, disposition_date,
            meeting_completed, meeting_time, n_opportunities]
    FROM opportunities)
SELECT table_name, coalesce(array_to_string(nulls, ','), '') AS null_columns,
       len(nulls) / len(checked) AS missing_ratio,
       len(nulls) / len(checked) <= 0.15 AS within_limit, count(*) AS n_rows
FROM (SELECT *, list_filter(checked, lambda name, place: cells[place] IS NULL) AS nulls FROM patterns)
GROUP BY ALL
