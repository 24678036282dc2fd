-- The rank-sum form of the area, with equal values sharing their mean rank.
-- uses: measures, labelled_cells
WITH ranked AS (
    SELECT measure, diagnosis,
           rank() OVER (PARTITION BY measure ORDER BY value)
               + (count(*) OVER (PARTITION BY measure, value) - 1) / 2 AS mean_rank
    FROM labelled_cells WHERE value IS NOT NULL)
SELECT measure, count(*) FILTER (diagnosis = 'M') AS positives,
       count(*) FILTER (diagnosis = 'B') AS negatives,
       (sum(mean_rank) FILTER (diagnosis = 'M') - positives * (positives + 1) / 2)
           / nullif(positives * negatives, 0) AS auc
FROM measures LEFT JOIN ranked USING (measure) GROUP BY measure
