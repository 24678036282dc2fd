-- uses: measures, case_cells
WITH counts AS (
    SELECT 'id' AS column_name, count(*) AS cells, count(*) - count(id) AS missing FROM clinical_raw
    UNION ALL SELECT 'diagnosis', count(*), count(*) - count(diagnosis) FROM clinical_raw
    UNION ALL SELECT measure, count(row_no), count(row_no) - count(value)
              FROM measures LEFT JOIN case_cells USING (measure) GROUP BY measure)
SELECT *, coalesce((20000 * missing + cells) // nullif(2 * cells, 0), 0) / 100 AS missing_pct
FROM (FROM counts UNION ALL SELECT '*', sum(cells)::BIGINT, sum(missing)::BIGINT FROM counts)
