"""Domain-agnostic DataFrame operators: merges, running totals, graphs and similarity."""
