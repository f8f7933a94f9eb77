"""Bronze layer: ingest files into the landing directory and audit them."""
