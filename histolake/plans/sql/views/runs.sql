-- The run logs with their document, job and status, which are null for an unreadable summary.
WITH parsed AS (SELECT *, CASE WHEN json_valid(summary) THEN summary END AS document FROM run_logs)
SELECT *, CASE WHEN json_type(document, '$.job') = 'VARCHAR' THEN document ->> '$.job' END AS job,
       CASE WHEN job IS NOT NULL AND json_type(document, '$.status') = 'VARCHAR'
            THEN document ->> '$.status' END AS status
FROM parsed
