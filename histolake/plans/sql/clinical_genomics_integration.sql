-- uses: first_cases, distinct_samples
SELECT sample_id, patient_id, row_no, upper(trim(diagnosis, ' ')) AS diagnosis, country,
       molecular_subtype,
       CASE WHEN isfinite(radius_mean) THEN radius_mean END AS radius_mean,
       CASE WHEN isfinite(concave_points_worst) THEN concave_points_worst END
           AS concave_points_worst,
       CASE WHEN isfinite(esr1_expr) THEN esr1_expr END AS esr1_expr
FROM distinct_samples JOIN first_cases ON patient_id = id
WHERE upper(trim(diagnosis, ' ')) IN ('M', 'B')
