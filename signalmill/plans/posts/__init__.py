"""Social media post pipelines: ingestion, preprocessing, and sentiment model training and scoring."""
