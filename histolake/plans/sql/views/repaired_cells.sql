-- The cells of the first cases, as stored, filled with the median and clamped to the fences.
-- uses: case_cells, first_cases
WITH cells AS (SELECT * FROM case_cells SEMI JOIN first_cases USING (row_no)),
medians AS (SELECT measure, quantile_disc(value, 0.5) AS median FROM cells GROUP BY ALL),
filled AS (SELECT *, coalesce(value, median) AS filled FROM cells JOIN medians USING (measure)),
bounds AS (
    SELECT measure, quantile_disc(filled, 0.25) AS q1, quantile_disc(filled, 0.75) AS q3,
           CASE WHEN q1 < q3 THEN q1 - 1.5 * (q3 - q1) END AS lower_bound,
           CASE WHEN q1 < q3 THEN q3 + 1.5 * (q3 - q1) END AS upper_bound
    FROM filled GROUP BY measure)
SELECT *, CASE WHEN filled < lower_bound THEN lower_bound
               WHEN filled > upper_bound THEN upper_bound ELSE filled END AS clamped
FROM filled JOIN bounds USING (measure)
