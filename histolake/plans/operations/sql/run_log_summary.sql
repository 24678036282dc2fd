-- uses: runs
WITH counted AS (
    SELECT *, [counter::BIGINT
               FOR counter IN json_extract(
                   document, ['$.final_rows', '$.records_ingested', '$.images_processed'])
               IF json_type(counter) IN ('BIGINT', 'UBIGINT')][1] AS produced
    FROM runs)
SELECT coalesce(job, '*unreadable*') AS job, count(*) AS runs,
       count(*) FILTER (status = 'SUCCESS') AS succeeded,
       count(*) FILTER (status = 'FAILED') AS failed,
       count(*) FILTER (status = 'SKIPPED') AS skipped,
       count(*) - succeeded - failed - skipped AS unfinished,
       coalesce(sum(produced) FILTER (status = 'SUCCESS'), 0)::BIGINT AS rows_produced,
       max(written_at) FILTER (status = 'SUCCESS') AS last_success_at
FROM counted GROUP BY 1
