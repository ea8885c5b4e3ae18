"""Expressions over article fields: tag lists, lengths, category tests."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A tag field is a JSON array of objects; every key of every object is a tag.
TAG_LIST_TYPE = "array<map<string,string>>"


def tag_list(tags_json: Column) -> Column:
    """Distinct tag keys in code-point order, or null for a malformed field.

    ``[]`` and ``[{}]`` give an empty array. Null, an empty string, text that
    is not JSON, a bare object, or an array holding anything but objects gives
    null, so such an article pairs with nothing.
    """
    # The JSON reader stops after the first complete value. Text after it would
    # break the field up inside an object or add to an enclosing array.
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    inside = F.from_json(F.concat(F.lit('{"v":'), tags_json, F.lit("}")), f"v {TAG_LIST_TYPE}", strict)["v"]
    alone = F.from_json(F.concat(F.lit("["), tags_json, F.lit("]")), f"array<{TAG_LIST_TYPE}>", strict)
    parsed = F.when(F.size(alone) == 1, inside)
    # flatten() is null as soon as one element (a JSON null) is null.
    return F.array_sort(F.array_distinct(F.flatten(F.transform(parsed, F.map_keys))))


def utf16_length(text: Column) -> Column:
    """Length in UTF-16 code units (a character outside the BMP counts 2); null is 0."""
    units = (F.octet_length(F.encode(text, "UTF-16BE")) / 2).cast("int")
    return F.coalesce(units, F.lit(0))


def in_blocked_category(category_ids: Column, blocked: Iterable[int]) -> Column:
    """True when the list holds a blocked id; null lists and elements never block."""
    blocked_arr = F.array(*[F.lit(int(b)) for b in blocked])
    return F.coalesce(F.exists(category_ids, lambda c: F.coalesce(
        F.array_contains(blocked_arr, c), F.lit(False))), F.lit(False))


def tag_score(shared: Column, size_a: Column, size_b: Column) -> Column:
    """100 * shared / union, multiplying before dividing."""
    return F.lit(100.0) * shared / (size_a + size_b - shared)


def set_score(tags_a: Column, tags_b: Column) -> Column:
    """Tag score of two distinct-tag arrays; null when both are empty."""
    return F.try_divide(F.lit(100.0) * F.size(F.array_intersect(tags_a, tags_b)),
                        F.size(F.array_union(tags_a, tags_b)))
