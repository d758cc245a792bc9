"""DataFrame operators: reshaping, joins, spatial assignment, quality checks, ids and merges."""
