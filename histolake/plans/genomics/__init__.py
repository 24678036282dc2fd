"""Tumour gene expression pipelines, from Parquet ingestion to clustering and anomaly detection."""
