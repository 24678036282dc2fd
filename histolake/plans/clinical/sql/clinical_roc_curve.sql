-- uses: labelled_cells
WITH steps AS (
    SELECT measure, value AS threshold, count(*) FILTER (diagnosis = 'M') AS malignant,
           count(*) FILTER (diagnosis = 'B') AS benign
    FROM labelled_cells WHERE value IS NOT NULL GROUP BY ALL)
SELECT measure, threshold, (sum(malignant) OVER at_least)::BIGINT AS tp,
       (sum(benign) OVER at_least)::BIGINT AS fp,
       tp / nullif(sum(malignant) OVER (PARTITION BY measure), 0) AS tpr,
       fp / nullif(sum(benign) OVER (PARTITION BY measure), 0) AS fpr
FROM steps WINDOW at_least AS (PARTITION BY measure ORDER BY threshold DESC)
