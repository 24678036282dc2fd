WITH rules(column_name, low, high) AS (
    VALUES ('age_at_diagnosis', 0, 120), ('survival_months', 0, 600),
           ('recurrence_free_months', 0, 600)),
cells AS (
    SELECT name, CASE WHEN isfinite(stored) THEN stored END AS value
    FROM genomics_raw UNPIVOT INCLUDE NULLS (
        stored FOR name IN (age_at_diagnosis, survival_months, recurrence_free_months)))
SELECT column_name, low::DOUBLE AS low, high::DOUBLE AS high,
       count(name) - count(value) AS missing, count(value) AS checked,
       count(*) FILTER (value < low) AS below, count(*) FILTER (value > high) AS above,
       below + above AS out_of_range
FROM rules LEFT JOIN cells ON name = column_name GROUP BY column_name, low, high
