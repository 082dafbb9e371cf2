-- uses: deal_sequence
SELECT membership_type AS from_type, next_type AS to_type, count(*) AS n_transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY membership_type) AS share,
       count(*) FILTER (next_term > term_months) AS n_longer,
       count(*) FILTER (next_term < term_months) AS n_shorter,
       avg(next_term - term_months) AS mean_term_change
FROM deal_sequence WHERE activated IS NOT NULL GROUP BY membership_type, next_type
