"""Clinical pipeline for labelled biopsy measurements, from CSV ingestion to a malignancy model."""
