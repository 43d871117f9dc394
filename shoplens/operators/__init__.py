"""Relational building blocks: filters, joins, aggregates, ranking, windows,
data quality, cohorts, de-duplication and table preparation."""
