"""DataFrame operators: quality checks, relational helpers, merges, interval joins and graph walks."""
