-- uses: distinct_samples
SELECT country, molecular_subtype, count(sample_id) AS samples,
       100 * count(sample_id) / sum(count(sample_id)) OVER (PARTITION BY country) AS pct_of_country,
       100 * count(sample_id) / sum(count(sample_id)) OVER (PARTITION BY molecular_subtype)
           AS pct_of_subtype
FROM (SELECT DISTINCT country FROM distinct_samples)
JOIN (SELECT DISTINCT molecular_subtype FROM distinct_samples) ON true
LEFT JOIN distinct_samples USING (country, molecular_subtype) GROUP BY country, molecular_subtype
