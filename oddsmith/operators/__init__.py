"""Generic DataFrame operators: projections, filters, reshaping, joins, aggregates, windows."""
