"""Normalizing district outlines stored as GeoJSON text.

A district outline may be a bare geometry, a Feature wrapping one, or junk.
The normalized geometry keeps only ``type`` and ``coordinates``: from the
top-level object when it has both keys, otherwise from its ``geometry``
member when that is an object with both keys. Only key presence is tested,
so ``{"type":"Point","coordinates":null}`` keeps a NULL coordinates field.
Everything else (NULL, blank, invalid JSON, arrays, WKT, collections, a
Feature whose geometry is null) gives NULL. ``coordinates`` is kept as
compact JSON text, since its nesting depth depends on the geometry type. Of a
repeated key the last value counts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _only_object(text: Column) -> Column:
    """The text of a JSON object without the space around it; NULL for anything else.

    A parser stops after the first complete value, so the text is put inside an array
    and inside an object, each with something after it. What closes one of them early
    leaves the other broken.
    """
    listed = F.from_json(F.concat(F.lit("["), text, F.lit(",1]")), "array<string>", STRICT)
    member = F.from_json(F.concat(F.lit('{"value":'), text, F.lit(',"end":1}')), "value string, end int", STRICT)
    alone = (F.array_size(listed) == 2) & (F.get(listed, F.lit(1)) == "1") & (member["end"] == 1)
    return F.when(alone & member["value"].startswith("{") & F.ltrim(F.translate(text, "\t\r\n", "   ")).startswith("{"), member["value"])


def _geometry(text: Column) -> Column:
    """``type`` and ``coordinates`` of an object that has both keys; NULL for any other text."""
    keys = F.json_object_keys(text)
    both = text.startswith("{") & F.array_contains(keys, "type") & F.array_contains(keys, "coordinates")
    return F.when(both, F.from_json(text, "type string, coordinates string", STRICT))


def normalize_geometry(geojson: Column) -> Column:
    """``struct<type:string, coordinates:string>`` or NULL."""
    outer = _only_object(geojson)
    return F.coalesce(_geometry(outer), _geometry(F.from_json(outer, "geometry string", STRICT)["geometry"]))
