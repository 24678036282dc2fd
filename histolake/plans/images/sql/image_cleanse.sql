-- uses: cleansed_images
SELECT * FROM cleansed_images
