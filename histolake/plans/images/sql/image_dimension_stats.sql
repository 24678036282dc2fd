SELECT count(*) AS images, min(width) AS width_min, max(width) AS width_max,
       (20 * sum(width) + count(*)) // (2 * count(*)) / 10 AS width_mean,
       min(height) AS height_min, max(height) AS height_max,
       (20 * sum(height) + count(*)) // (2 * count(*)) / 10 AS height_mean,
       count(DISTINCT (width, height)) AS unique_sizes,
       coalesce(list_sort(list_distinct(list(mode))), []) AS modes,
       coalesce(list_sort(list_distinct(list(format))), []) AS formats,
       coalesce(list_sort(list_distinct(list(channels))), []) AS channel_counts
FROM (SELECT DISTINCT * FROM images_meta) WHERE width > 0 AND height > 0
