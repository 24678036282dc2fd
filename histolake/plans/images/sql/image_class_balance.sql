-- uses: cleansed_images
SELECT category, count(*) AS images, 100 * count(*) / sum(count(*)) OVER () AS image_pct
FROM cleansed_images GROUP BY category
