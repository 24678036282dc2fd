-- uses: labelled_cells, fisher_ranking
WITH spans AS (
    SELECT measure, fisher_rank, min(value) AS low, max(value) AS high
    FROM labelled_cells JOIN fisher_ranking USING (measure) WHERE fisher_rank <= 5 GROUP BY ALL),
binned AS (
    SELECT *, if(low = high, 0, least(floor((value - low) / (high - low) * 50), 49))::INT AS bin
    FROM labelled_cells JOIN spans USING (measure) WHERE value IS NOT NULL)
SELECT x.measure AS x_measure, y.measure AS y_measure, x.diagnosis, x.bin AS x_bin, y.bin AS y_bin,
       count(*) AS cases
FROM binned x JOIN binned y ON x.row_no = y.row_no AND x.fisher_rank < y.fisher_rank GROUP BY ALL
