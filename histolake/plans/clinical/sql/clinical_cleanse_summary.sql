-- uses: first_cases
WITH filled AS (
    FROM (SELECT count(COLUMNS(*)) FROM clinical_raw HAVING count(*) > 0)
    UNPIVOT (cells FOR name IN (COLUMNS(*)))),
kept AS (SELECT id, upper(trim(diagnosis, ' ')) AS label FROM first_cases)
SELECT (SELECT count(*) FROM clinical_raw) AS initial_rows,
       (SELECT coalesce(list(name ORDER BY name), []) FROM filled WHERE cells = 0) AS empty_columns,
       (SELECT count(*) FROM clinical_raw) - count(*) AS duplicates_removed,
       count(*) FILTER (label IS NULL) AS null_labels,
       count(*) FILTER (label NOT IN ('M', 'B')) AS invalid_labels,
       count(*) FILTER (label IN ('M', 'B')) AS final_rows,
       count(*) FILTER (label = 'M') AS malignant_rows,
       count(*) FILTER (label = 'B') AS benign_rows,
       count(*) FILTER (label IN ('M', 'B') AND id IS NULL) AS null_ids
FROM kept
