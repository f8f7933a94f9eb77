"""Reports on agent telemetry for containers, databases and batch jobs."""
