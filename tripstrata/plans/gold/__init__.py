"""Gold layer: build and refresh daily aggregates in tables and in the serving database."""
