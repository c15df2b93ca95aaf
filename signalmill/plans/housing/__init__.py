"""Home price pipeline: listing ingestion and exploration, feature engineering, modeling and error analysis."""
