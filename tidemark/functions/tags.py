"""Tag sets: cleaning, canonical series keys and tag predicates.

A series is identified by its metric plus ``series_key``: the JSON text of its
tags with members sorted by key (UTF-8 byte order), no white space, non-ASCII
characters kept as they are.  Spark cannot join, sort or window on a map, so
operators group and join on this string and carry the map along.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def complete_pairs(pairs: Column) -> Column:
    """Tag pairs (array<struct<key,value>>) with both key and value present;
    a NULL list gives an empty one."""
    kept = F.filter(pairs, lambda p: p["key"].isNotNull() & p["value"].isNotNull())
    return F.coalesce(kept, F.array().cast("array<struct<key:string,value:string>>"))


def has_duplicate_key(pairs: Column) -> Column:
    """True when a key occurs twice among the complete pairs."""
    keys = complete_pairs(pairs)["key"]
    return F.size(F.array_distinct(keys)) != F.size(keys)


def tags_from_pairs(pairs: Column) -> Column:
    """Tag map, sorted by key, of the complete pairs; NULL for a list with a
    repeated key (which validation rejects)."""
    return tags_from_complete_pairs(complete_pairs(pairs))


def tags_from_complete_pairs(pairs: Column) -> Column:
    """Tag map, sorted by key, of pairs that all have a key and a value;
    NULL when a key repeats, so such a list never reaches the map
    constructor, whatever order the optimizer evaluates things in."""
    keys = pairs["key"]
    unique = F.size(F.array_distinct(keys)) == F.size(keys)
    return F.when(unique, F.map_from_entries(F.sort_array(pairs)))


def series_key(tags: Column) -> Column:
    """Canonical JSON text of a tag map, independent of tag order."""
    return sorted_series_key(F.map_from_entries(F.sort_array(F.map_entries(tags))))


def sorted_series_key(tags: Column) -> Column:
    """``series_key`` of a map that is already sorted by key."""
    return F.when(F.size(tags) == 0, F.lit("{}")).otherwise(F.to_json(tags))


def tags_of_key(key: Column) -> Column:
    """The tag map that a series key was made of.

    Spark sorts all rows of a task to carry a map through an aggregation, but
    not to carry counts and sums.  So aggregations by series leave the map out
    and read it from the key of each result.
    """
    return F.from_json(key, "map<string,string>")


def project_tags(tags: Column, keys: Iterable[str]) -> Column:
    """The tag map restricted to ``keys``."""
    keys = sorted(set(keys))
    if not keys:
        return F.create_map().cast("map<string,string>")
    wanted = F.array(*[F.lit(k) for k in keys])
    return F.map_filter(tags, lambda k, v: F.array_contains(wanted, k))


def _alternatives(spec) -> list[str] | None:
    """Literal values a filter spec accepts, or None for the '*' wildcard.

    A spec is a string (``'a|b'`` splits into alternatives) or a list of
    strings; '*' anywhere means any value of a present key.
    """
    if isinstance(spec, str):
        values = spec.split("|")
    elif isinstance(spec, Sequence):
        values = [str(v) for v in spec]
    else:
        raise TypeError(f"tag filter value must be a string or a list, not {type(spec).__name__}")
    if "*" in values:
        return None
    return values


def tag_predicate(tags: Column, filters: Mapping[str, object] | None) -> Column:
    """Predicate over a tag map: every filtered key is present and its value
    is one of the literals (case-sensitive), '*' accepting any value.
    An empty filter accepts every series."""
    cond = F.lit(True)
    for key, spec in (filters or {}).items():
        value = tags.getItem(key)
        alts = _alternatives(spec)
        if alts is None:
            cond = cond & value.isNotNull()
        else:
            cond = cond & F.coalesce(value.isin(alts), F.lit(False))
    return cond
