-- uses: cleansed_images
WITH cells(section, category, x) AS (
    SELECT 'width', category, width::DOUBLE FROM cleansed_images
    UNION ALL SELECT 'height', category, height FROM cleansed_images
    UNION ALL SELECT 'aspect_ratio', '*', width / height FROM cleansed_images
    UNION ALL SELECT 'brightness', category, if(isfinite(mean_brightness), mean_brightness, NULL)
              FROM cleansed_images),
described AS (
    SELECT section, category, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min, max(x) AS max
    FROM cells GROUP BY ALL)
SELECT section, category, statistic, value
FROM described UNPIVOT INCLUDE NULLS (value FOR statistic IN (mean, std, min, max))
WHERE section <> 'brightness' OR statistic IN ('mean', 'std')
UNION ALL SELECT 'balance', category, 'count', count(*) FROM cleansed_images GROUP BY category
UNION ALL SELECT 'balance', category, 'percent', 100 * count(*) / sum(count(*)) OVER ()
          FROM cleansed_images GROUP BY category
UNION ALL SELECT 'aspect_ratio', '*', 'extreme', count(*) FILTER (x NOT BETWEEN 0.5 AND 2)
          FROM cells WHERE section = 'aspect_ratio' HAVING count(*) > 0
