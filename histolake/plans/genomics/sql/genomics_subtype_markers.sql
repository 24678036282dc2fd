-- uses: feature_cells
WITH cells AS (
    SELECT molecular_subtype AS subtype, feature AS gene, value FROM feature_cells
    WHERE molecular_subtype <> 'UNKNOWN' AND suffix(feature, '_expr')),
contrasts AS (
    SELECT molecular_subtype, gene,
           avg(value) FILTER (subtype = molecular_subtype) AS mean_in,
           avg(value) FILTER (subtype <> molecular_subtype) AS mean_out,
           if(min(value) = max(value), 0, (mean_in - mean_out) ^ 2)
               / (var_samp(value) FILTER (subtype = molecular_subtype)
                  + var_samp(value) FILTER (subtype <> molecular_subtype) + 1e-9) AS fisher_ratio
    FROM cells JOIN (SELECT DISTINCT subtype AS molecular_subtype, gene FROM cells) USING (gene)
    GROUP BY molecular_subtype, gene)
SELECT molecular_subtype,
       (row_number() OVER (PARTITION BY molecular_subtype ORDER BY fisher_ratio DESC, gene))::INT
           AS marker_rank,
       gene, mean_in, mean_out, fisher_ratio
FROM contrasts WHERE fisher_ratio IS NOT NULL QUALIFY marker_rank <= 10
