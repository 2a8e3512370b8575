"""DataFrame operators: filters, document flattening, merges, profiles, reconciliation,
dashboard measures and ordering."""
