"""DataFrame-to-DataFrame operators: extraction, ordered cuts, joins, state transitions and maintenance."""
