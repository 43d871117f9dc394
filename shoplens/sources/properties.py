"""JSON properties without a fixed schema, unfolded into typed columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.sources.versions import Publication, read_published


def found_schema(rows: DataFrame, column: str) -> T.StructType:
    """The fields of all JSON objects in ``column`` with the widest type each one needs.

    Fields whose values have no type in common stay variants.  One schema reaches the driver.
    """
    text = rows.agg(F.schema_of_variant_agg(F.try_parse_json(column))).first()[0] or ""
    if not text.startswith("OBJECT<"):
        return T.StructType()
    return T.StructType.fromDDL(text.replace("OBJECT<", "STRUCT<")[len("STRUCT<") : -1])


def unfold_properties(rows: DataFrame, column: str, prefix: str = "") -> DataFrame:
    """``rows`` with ``column`` replaced by one typed column per field, in order of their names.

    A field that an object lacks is null; so are all fields of null and unreadable text.  ``prefix``
    goes before the new names, to keep them apart from present columns.
    """
    value = F.try_parse_json(column)
    fields = [
        F.try_variant_get(value, f"$['{f.name}']", f.dataType.simpleString()).alias(f"{prefix}{f.name}")
        for f in found_schema(rows, column)
    ]
    return rows.select(*[c for c in rows.columns if c != column], *fields)


def publish_properties(rows: DataFrame, column: str, target: str, prefix: str = "") -> DataFrame:
    """Publish the unfolded rows and, apart from them, the rows whose JSON cannot be read; returns the first."""
    bad = F.col(column).isNotNull() & F.try_parse_json(column).isNull()
    publication = Publication(rows.sparkSession, target)
    publication.write("unreadable", rows.where(bad))
    publication.write("unfolded", unfold_properties(rows.where(~bad), column, prefix))
    publication.finish()
    return read_published(rows.sparkSession, target, "unfolded")


EVENT_PROPERTIES_SQL = """
SELECT event_id, ts, user_id, event_type, value, CAST(json_extract(props, '$.k') AS BIGINT) AS prop_k
FROM events WHERE props IS NULL OR json_valid(props)
"""
