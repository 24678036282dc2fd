-- uses: measures, repaired_cells
SELECT measure, count(value) AS present, count(filled) - count(value) AS imputed,
       any_value(median) AS median, avg(value) AS mean_before, avg(filled) AS mean_after
FROM measures LEFT JOIN repaired_cells USING (measure) GROUP BY measure
