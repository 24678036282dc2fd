-- uses: measures, case_cells
WITH pairs AS (
    SELECT a.measure AS measure_a, b.measure AS measure_b, count(*) AS n,
           CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value)
                THEN corr(a.value, b.value) END AS correlation
    FROM case_cells a JOIN case_cells b USING (row_no)
    WHERE a.value IS NOT NULL AND b.value IS NOT NULL GROUP BY 1, 2)
SELECT a.measure AS measure_a, b.measure AS measure_b, coalesce(n, 0) AS n, correlation,
       a.position > b.position AND coalesce(abs(correlation) > 0.9, false) AS is_redundant
FROM measures a JOIN measures b ON true
LEFT JOIN pairs ON pairs.measure_a = a.measure AND pairs.measure_b = b.measure
