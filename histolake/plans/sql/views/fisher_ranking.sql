-- uses: measures, labelled_cells
WITH classes AS (
    SELECT measure,
           avg(value) FILTER (diagnosis = 'M') AS mean_m,
           avg(value) FILTER (diagnosis = 'B') AS mean_b,
           var_samp(value) FILTER (diagnosis = 'M') AS var_m,
           var_samp(value) FILTER (diagnosis = 'B') AS var_b,
           (mean_m - mean_b) ^ 2 / (var_m + var_b + 1e-9) AS fisher_ratio
    FROM measures LEFT JOIN labelled_cells USING (measure) GROUP BY measure)
SELECT *, (row_number() OVER (ORDER BY fisher_ratio DESC NULLS LAST, measure))::INT AS fisher_rank
FROM classes
