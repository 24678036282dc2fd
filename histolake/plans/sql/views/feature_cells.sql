-- One row per distinct sample and feature, with null for every gap.
-- uses: distinct_samples
SELECT sample_id, country, molecular_subtype, feature,
       CASE WHEN isfinite(stored) THEN stored END AS value
FROM distinct_samples UNPIVOT INCLUDE NULLS (
    stored FOR feature IN (tumor_grade, tumor_size_cm, lymph_nodes_positive, bmi, COLUMNS('_expr$')))
