"""Read-only operational reports: data quality, work lists, reconciliations and gaps."""
