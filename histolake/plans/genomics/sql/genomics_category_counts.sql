WITH cells AS (
    SELECT column_name, stored,
           coalesce(nullif(upper(trim(stored, ' ')), ''), 'UNKNOWN') AS clean_value
    FROM (SELECT DISTINCT * FROM genomics_raw) UNPIVOT INCLUDE NULLS (stored FOR column_name IN (
        population, country, batch, vital_status, recurrence_event, molecular_subtype)))
SELECT column_name, clean_value, count(*) AS samples, count(DISTINCT stored) AS spellings,
       count(*) FILTER (stored IS DISTINCT FROM clean_value) AS changed
FROM cells GROUP BY column_name, clean_value
