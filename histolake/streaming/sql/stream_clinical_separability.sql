-- uses: labelled_cells
SELECT date_trunc('month', examined_at)::DATE AS exam_month, measure,
       count(value) FILTER (diagnosis = 'M') AS n_m, count(value) FILTER (diagnosis = 'B') AS n_b,
       avg(value) FILTER (diagnosis = 'M') AS mean_m, avg(value) FILTER (diagnosis = 'B') AS mean_b,
       (mean_m - mean_b) ^ 2 / (var_samp(value) FILTER (diagnosis = 'M')
                                + var_samp(value) FILTER (diagnosis = 'B') + 1e-9) AS fisher_ratio
FROM labelled_cells WHERE examined_at IS NOT NULL GROUP BY 1, 2
