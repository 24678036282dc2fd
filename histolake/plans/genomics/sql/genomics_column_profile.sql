WITH layout AS (
    SELECT column_name, column_type, (row_number() OVER ())::INT AS ordinal
    FROM (DESCRIBE genomics_raw)),
cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM (SELECT DISTINCT * FROM genomics_raw))
    UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*))))
SELECT column_name, ordinal, count(name) - count(cell) AS null_count,
       count(*) FILTER (column_type = 'DOUBLE' AND NOT isfinite(try_cast(cell AS DOUBLE)))
           AS non_finite_count,
       100 * null_count / greatest(count(name), 1) AS null_pct,
       count(name) > 0 AND count(cell) = 0 AS is_empty,
       column_type IN ('INTEGER', 'BIGINT', 'DOUBLE') AND NOT is_empty AND column_name NOT IN (
           'sample_id', 'patient_id', 'age_at_diagnosis', 'survival_months', 'recurrence_free_months'
       ) AS is_feature
FROM layout LEFT JOIN cells ON name = column_name GROUP BY column_name, column_type, ordinal
