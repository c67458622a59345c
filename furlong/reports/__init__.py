"""Read-only summary reports for validating the source data and a rebuild."""
