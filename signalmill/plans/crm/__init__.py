"""Ingestion, validation, queries and maintenance for the six related CRM tables."""
