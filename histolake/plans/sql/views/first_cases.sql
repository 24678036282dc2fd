-- Each patient's first record, and all records without id.
SELECT * FROM clinical_raw QUALIFY id IS NULL OR row_no = min(row_no) OVER (PARTITION BY id)
