-- uses: deal_sequence
SELECT account_id, deal_no, deal_id, activated, membership_type, term_months, next_type,
       next_activated, due_ts, (next_activated::DATE - due_ts::DATE)::INT AS gap_days
FROM deal_sequence
