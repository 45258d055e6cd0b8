"""Table-level operators: filters, cohort membership, counts, ratios and rankings."""
