-- Each stored sample once, with its copies and whether a finite value breaks a range rule.
SELECT *, (isfinite(age_at_diagnosis) AND age_at_diagnosis NOT BETWEEN 0 AND 120
           OR isfinite(survival_months) AND survival_months NOT BETWEEN 0 AND 600
           OR isfinite(recurrence_free_months) AND recurrence_free_months NOT BETWEEN 0 AND 600
          ) AS is_out_of_range
FROM (SELECT *, count(*) AS copies FROM genomics_raw GROUP BY ALL)
