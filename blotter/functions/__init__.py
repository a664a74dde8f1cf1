"""Column-level building blocks: cell rules and statistical aggregates."""
