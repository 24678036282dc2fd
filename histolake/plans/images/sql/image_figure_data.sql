-- uses: cleansed_images
SELECT category, width, height, count(*) AS images,
       (sum(count(*)) OVER (PARTITION BY category))::BIGINT AS category_images,
       100 * category_images / sum(count(*)) OVER () AS category_pct
FROM cleansed_images GROUP BY category, width, height
