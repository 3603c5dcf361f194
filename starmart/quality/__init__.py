"""Data quality checks for raw inputs: rules, profiling, reconciliation and entity resolution."""
