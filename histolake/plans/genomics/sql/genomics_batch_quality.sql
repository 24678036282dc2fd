-- uses: checked_samples
WITH samples AS (
    SELECT coalesce(nullif(upper(trim(batch, ' ')), ''), 'UNKNOWN') AS clean_batch, copies,
           is_out_of_range,
           list_count([population, country, batch, molecular_subtype, vital_status,
                       recurrence_event, distant_metastasis::VARCHAR])
               + len([x FOR x IN [age_at_diagnosis, survival_months, recurrence_free_months]
                      IF isfinite(x)]) AS present,
           [tumor_grade, tumor_size_cm, lymph_nodes_positive, bmi, *COLUMNS('_expr$')] AS features
    FROM checked_samples)
SELECT clean_batch AS batch, sum(copies)::BIGINT AS delivered, count(*) AS samples,
       sum(copies - 1)::BIGINT AS duplicates, sum(10 - present)::BIGINT AS missing_critical,
       count(*) FILTER (is_out_of_range) AS out_of_range,
       count(*) FILTER (len([x FOR x IN features IF isfinite(x)]) < len(features)) AS incomplete
FROM samples GROUP BY clean_batch
