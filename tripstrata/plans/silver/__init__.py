"""Silver layer: ingestion and maintenance of the cleaned trips table."""
