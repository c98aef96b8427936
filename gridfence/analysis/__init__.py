"""Read-only diagnostics, validation and workload estimates for enrichment and reporting."""
