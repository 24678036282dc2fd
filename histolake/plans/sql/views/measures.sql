-- The 30 measures in table order.
SELECT column_name AS measure, row_number() OVER () AS position
FROM (DESCRIBE SELECT COLUMNS('_(mean|se|worst)$') FROM clinical_raw)
