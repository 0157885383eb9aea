"""Reading the estate, JDBC extraction, Bronze snapshots with manifests, and published dataset versions."""
