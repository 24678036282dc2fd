-- uses: distinct_contents
SELECT * FROM distinct_contents
WHERE width > 0 AND height > 0 AND lower(category) IN ('normal', 'benign', 'malignant')
