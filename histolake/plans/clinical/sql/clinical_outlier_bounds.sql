-- uses: measures, repaired_cells
SELECT measure, q1, q3, lower_bound, upper_bound,
       count(*) FILTER (clamped > filled) AS clamped_low,
       count(*) FILTER (clamped < filled) AS clamped_high, avg(clamped) AS mean_after
FROM measures LEFT JOIN repaired_cells USING (measure) GROUP BY ALL
