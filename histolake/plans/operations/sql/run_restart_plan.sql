-- uses: runs
WITH steps AS (
    SELECT site, split_part(job, '_', 1) AS dataset, suffix(job, '_ingest') AS is_ingest, status,
           row_number() OVER (ORDER BY written_at, run_id) AS turn
    FROM runs WHERE regexp_full_match(job, '(clinical|genomics|image)_(ingest|cleanse)'))
SELECT site, dataset,
       last(status ORDER BY turn) FILTER (is_ingest) AS ingest_status,
       last(status ORDER BY turn) FILTER (NOT is_ingest) AS cleanse_status,
       CASE WHEN coalesce(ingest_status, '') NOT IN ('SUCCESS', 'SKIPPED') THEN 'ingest'
            WHEN cleanse_status IS DISTINCT FROM 'SUCCESS' THEN 'cleanse'
            WHEN max(turn) FILTER (is_ingest AND status = 'SUCCESS')
                 > max(turn) FILTER (NOT is_ingest) THEN 'cleanse'
            ELSE 'none' END AS next_step
FROM steps GROUP BY site, dataset
