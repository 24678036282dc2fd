-- uses: feature_cells
WITH genes AS (
    SELECT column_name AS feature, row_number() OVER () AS position
    FROM (DESCRIBE SELECT COLUMNS('_expr$') FROM genomics_raw)),
cells AS (SELECT * FROM feature_cells JOIN genes USING (feature) WHERE value IS NOT NULL)
SELECT a.feature AS gene_a, b.feature AS gene_b, count(*) AS n,
       corr(a.value, b.value) AS correlation
FROM cells a JOIN cells b ON a.sample_id = b.sample_id AND a.position > b.position
GROUP BY 1, 2
HAVING min(a.value) < max(a.value) AND min(b.value) < max(b.value) AND abs(correlation) > 0.9
