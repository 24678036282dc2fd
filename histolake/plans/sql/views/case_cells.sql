-- One row per raw case and measure, with the clean diagnosis and null for every gap.
SELECT row_no, id, examined_at, measure,
       CASE WHEN upper(trim(diagnosis, ' ')) IN ('M', 'B') THEN upper(trim(diagnosis, ' ')) END
           AS diagnosis,
       CASE WHEN isfinite(stored) THEN stored END AS value
FROM clinical_raw UNPIVOT INCLUDE NULLS (stored FOR measure IN (COLUMNS('_(mean|se|worst)$')))
