"""DataFrame operators: lookups, shapes, aggregates, selections and message checks."""
