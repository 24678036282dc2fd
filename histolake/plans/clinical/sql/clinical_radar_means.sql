-- uses: labelled_cells
WITH pooled AS (
    SELECT measure, avg(value) AS mean, stddev_pop(value) AS std FROM labelled_cells GROUP BY ALL)
SELECT diagnosis, measure, count(value) AS n,
       avg(CASE WHEN std > 0 THEN (value - mean) / std ELSE 0 * value END) AS mean_scaled_value
FROM labelled_cells JOIN pooled USING (measure) GROUP BY ALL
