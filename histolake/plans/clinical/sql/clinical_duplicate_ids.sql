SELECT id, count(*) AS row_count, count(*) - 1 AS removed, min(row_no) AS kept_row_no,
       count(DISTINCT (diagnosis, measures)) AS versions,
       count(DISTINCT label) FILTER (label IN ('M', 'B')) = 2 AS label_conflict
FROM (SELECT id, row_no, diagnosis, upper(trim(diagnosis, ' ')) AS label,
             [*COLUMNS('_(mean|se|worst)$')] AS measures
      FROM clinical_raw)
WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
