-- Each genomic sample once, with its categories cleaned.
SELECT * REPLACE (
    coalesce(nullif(upper(trim(population, ' ')), ''), 'UNKNOWN') AS population,
    coalesce(nullif(upper(trim(country, ' ')), ''), 'UNKNOWN') AS country,
    coalesce(nullif(upper(trim(batch, ' ')), ''), 'UNKNOWN') AS batch,
    coalesce(nullif(upper(trim(vital_status, ' ')), ''), 'UNKNOWN') AS vital_status,
    coalesce(nullif(upper(trim(recurrence_event, ' ')), ''), 'UNKNOWN') AS recurrence_event,
    coalesce(nullif(upper(trim(molecular_subtype, ' ')), ''), 'UNKNOWN') AS molecular_subtype)
FROM (SELECT DISTINCT * FROM genomics_raw)
