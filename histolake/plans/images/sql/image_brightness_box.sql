-- uses: cleansed_images
WITH cells AS (
    SELECT category, mean_brightness AS value FROM cleansed_images WHERE isfinite(mean_brightness)),
boxes AS (
    SELECT category, count(*) AS n, quantile_cont(value, 0.25) AS q1,
           quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM cells GROUP BY category),
placed AS (
    SELECT *, value BETWEEN low - 1e-9 * abs(low) AND high + 1e-9 * abs(high) AS is_inside
    FROM cells JOIN boxes USING (category))
SELECT category, n, q1, median, q3, min(value) FILTER (is_inside) AS whisker_low,
       max(value) FILTER (is_inside) AS whisker_high, count(*) FILTER (NOT is_inside) AS outliers
FROM placed GROUP BY ALL
