SELECT id, row_no, received_at, count(*) OVER (PARTITION BY id) AS versions,
       CASE WHEN upper(trim(diagnosis, ' ')) IN ('M', 'B') THEN upper(trim(diagnosis, ' ')) END
           AS diagnosis,
       CASE WHEN isfinite(COLUMNS('_(mean|se|worst)$')) THEN COLUMNS('_(mean|se|worst)$') END
FROM clinical_raw WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC, row_no DESC) = 1
