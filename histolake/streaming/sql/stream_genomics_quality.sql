-- uses: checked_samples
SELECT date_trunc('week', assayed_at)::DATE AS week_start, count(*) AS samples,
       count(*) FILTER (coalesce(trim(molecular_subtype, ' '), '') = '') AS missing_subtype,
       count(*) FILTER (isfinite(survival_months) IS NOT TRUE) AS missing_survival,
       count(*) FILTER (is_out_of_range) AS out_of_range
FROM checked_samples GROUP BY 1
