WITH counts AS (
    SELECT date_trunc('month', modified_at)::DATE AS scan_month, lower(category) AS category,
           count(*) AS images
    FROM (SELECT DISTINCT * FROM images_meta)
    WHERE width > 0 AND height > 0 AND lower(category) IN ('normal', 'benign', 'malignant')
    GROUP BY 1, 2)
SELECT *, 100 * images / sum(images) OVER (PARTITION BY scan_month) AS image_pct FROM counts
