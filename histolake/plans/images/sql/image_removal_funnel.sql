-- uses: distinct_contents, cleansed_images
WITH steps(step_no, rule_name, rows_out) AS (
    SELECT 0, NULL, count(*) FROM images_meta
    UNION ALL SELECT 1, 'exact_duplicate', count(*) FROM (SELECT DISTINCT * FROM images_meta)
    UNION ALL SELECT 2, 'hash_duplicate', count(*) FROM distinct_contents
    UNION ALL SELECT 3, 'invalid_dimensions', count(*) FROM distinct_contents
              WHERE width > 0 AND height > 0
    UNION ALL SELECT 4, 'unknown_category', count(*) FROM cleansed_images)
SELECT step_no, rule_name, lag(rows_out) OVER (ORDER BY step_no) AS rows_in,
       rows_in - rows_out AS removed, rows_out
FROM steps QUALIFY step_no > 0
