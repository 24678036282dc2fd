-- uses: cleansed_images
SELECT path, modified_at, category, width, height, width / height AS aspect_ratio,
       if(width > height, 'wide', 'tall') AS shape
FROM cleansed_images WHERE width / height NOT BETWEEN 0.5 AND 2
