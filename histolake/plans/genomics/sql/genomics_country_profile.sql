-- uses: feature_cells
SELECT country, feature, count(*) AS samples, count(value) AS n, avg(value) AS mean,
       stddev_samp(value) AS std
FROM feature_cells GROUP BY ALL
