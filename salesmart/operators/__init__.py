"""DataFrame-to-DataFrame operators: validation, warehouse, marts, reports, audits."""
