SELECT diagnosis AS raw_value,
       CASE WHEN upper(trim(diagnosis, ' ')) IN ('M', 'B') THEN upper(trim(diagnosis, ' ')) END
           AS label,
       CASE WHEN diagnosis IS NULL THEN 'missing' WHEN diagnosis IN ('M', 'B') THEN 'valid'
            WHEN label IS NOT NULL THEN 'repaired' ELSE 'invalid' END AS status,
       count(*) AS row_count
FROM clinical_raw GROUP BY diagnosis
