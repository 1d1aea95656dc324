"""Table operators: staging, typed tables, the aggregate, trends, checks and reports."""
