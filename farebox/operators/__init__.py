"""DataFrame operators: cleaning, relational helpers, quality checks, sessions."""
