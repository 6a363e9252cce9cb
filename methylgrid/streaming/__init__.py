"""Incremental ingestion and imputation as call-file deliveries land."""
