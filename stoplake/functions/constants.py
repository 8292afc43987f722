"""Literal column expressions, cached because building each element requires a JVM call."""

from collections.abc import Hashable, Iterable, Mapping
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_one_of(text: Column, choices: Iterable[str]) -> Column:
    """Return ``text.isin(choices)``, caching the literals for reuse across columns."""
    return text.isin(_to_literals(tuple(choices)))


def literal_array(texts: Iterable[str]) -> Column:
    """Return a literal array of strings."""
    return _build_array(tuple(texts))


def literal_map(entries: Mapping[str, Hashable]) -> Column:
    """Return a literal map with string keys."""
    return _build_map(tuple(entries), tuple(entries.values()))


@lru_cache
def _to_literals(texts: tuple[str, ...]) -> list[Column]:
    return [F.lit(text) for text in texts]


@lru_cache
def _build_array(texts: tuple[str, ...]) -> Column:
    return F.array(_to_literals(texts)).cast("array<string>")


@lru_cache
def _build_map(keys: tuple[str, ...], values: tuple[Hashable, ...]) -> Column:
    return F.map_from_arrays(_build_array(keys), F.lit(list(values)))
