"""News article pipelines: ingestion, preprocessing, TF-IDF, near-duplicate detection and topic classification."""
