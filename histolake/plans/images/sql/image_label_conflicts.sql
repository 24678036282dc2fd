SELECT file_hash,
       count(DISTINCT path) FILTER (lower(category) = 'normal') AS normal_paths,
       count(DISTINCT path) FILTER (lower(category) = 'benign') AS benign_paths,
       count(DISTINCT path) FILTER (lower(category) = 'malignant') AS malignant_paths,
       min(path) AS first_path, first(lower(category) ORDER BY path, modified_at) AS first_class
FROM images_meta WHERE file_hash IS NOT NULL AND lower(category) IN ('normal', 'benign', 'malignant')
GROUP BY file_hash HAVING count(DISTINCT lower(category)) > 1
