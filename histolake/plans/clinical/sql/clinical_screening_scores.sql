-- uses: labelled_cells, fisher_ranking
WITH predictions AS (
    SELECT measure, (mean_m + mean_b) / 2 AS cutoff, diagnosis = 'M' AS is_malignant,
           min(value) OVER (PARTITION BY measure) < max(value) OVER (PARTITION BY measure)
               AND sign(value - cutoff) * sign(mean_m - mean_b) > 0 AS is_flagged
    FROM labelled_cells JOIN fisher_ranking USING (measure)
    WHERE value IS NOT NULL AND mean_m + mean_b IS NOT NULL)
SELECT measure, cutoff,
       count(*) FILTER (is_malignant AND is_flagged) AS tp,
       count(*) FILTER (NOT is_malignant AND is_flagged) AS fp,
       count(*) FILTER (is_malignant AND NOT is_flagged) AS fn,
       count(*) FILTER (NOT is_malignant AND NOT is_flagged) AS tn,
       (tp + tn) / count(*) AS accuracy, tp / greatest(tp + fp, 1) AS precision_score,
       tp / greatest(tp + fn, 1) AS recall_score, 2 * tp / greatest(2 * tp + fp + fn, 1) AS f1_score
FROM predictions GROUP BY measure, cutoff
