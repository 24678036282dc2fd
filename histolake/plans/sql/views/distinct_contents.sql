-- Each image row once, and of the rows with one hash only the first by path and time.
SELECT * FROM (SELECT DISTINCT * FROM images_meta)
QUALIFY file_hash IS NULL OR row_number() OVER (PARTITION BY file_hash ORDER BY path, modified_at) = 1
