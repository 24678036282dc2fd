SELECT file_hash, path, min(path) OVER same AS original_path, count(*) OVER same AS copies
FROM (SELECT DISTINCT file_hash, path FROM images_meta WHERE file_hash IS NOT NULL)
WINDOW same AS (PARTITION BY file_hash) QUALIFY path <> original_path
