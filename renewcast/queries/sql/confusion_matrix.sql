-- uses: scores
SELECT *, n_rows / nullif(sum(n_rows) OVER (PARTITION BY model_id, label), 0) AS share_of_label
FROM (SELECT c.model_id, c.label, c.prediction, count(z) AS n_rows
      FROM (SELECT DISTINCT model_id, unnest([0, 0, 1, 1]) AS label, unnest([0, 1, 0, 1]) AS prediction
            FROM model_weights) c
      LEFT JOIN scores s ON s.model_id = c.model_id AND s.label = c.label AND (z > 0)::INT = prediction
      GROUP BY ALL)
