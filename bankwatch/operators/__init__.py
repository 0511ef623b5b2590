"""DataFrame-to-DataFrame operators: histories, facts, enrichment, rules and analytics."""
