-- uses: distinct_samples
SELECT replace(country, '_', ' ') AS country_name, count(*) AS samples,
       100 * count(*) / sum(count(*)) OVER () AS sample_pct
FROM distinct_samples GROUP BY 1
