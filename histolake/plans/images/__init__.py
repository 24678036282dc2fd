"""Ultrasound image pipelines: metadata ingestion, class balance and size statistics."""
