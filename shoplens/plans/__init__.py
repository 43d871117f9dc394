"""Composed plans: star schema, views, measures, reports, layouts and the full refresh."""
