"""Reading, ingesting, exporting and publishing the shop tables."""

from shoplens.sources.tables import Sources, load_sources, read_source, register_views, typed

__all__ = ["Sources", "load_sources", "read_source", "register_views", "typed"]
