"""Positions of pattern matches in texts, from built-in Spark SQL functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EMPTY = "array<struct<kind:string,start:int,stop:int,value:string>>"


def with_matches(rows: DataFrame, text: str, patterns: dict[str, str]) -> DataFrame:
    """Add one array column per pattern: its leftmost non-overlapping matches in ``text``.

    The matches come first in a projection of their own, so that texts without any don't
    pay for the positions."""
    return rows.withColumns(
        {name: F.regexp_extract_all(text, F.lit(pattern), F.lit(0)) for name, pattern in patterns.items()}
    )


def located(text: Column, matches: Column, kind: str, pattern: str, keep: Callable[[Column], Column]) -> Column:
    """``kind``, ``start``, ``stop`` (code points, end exclusive) and ``value`` of each match
    that ``keep`` accepts. The pieces between matches give the distance from one to the next."""
    pairs = F.zip_with(F.split(text, pattern, -1), matches, lambda gap, value: F.struct(F.length(gap).alias("gap"), value.alias("value")))

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + pair["gap"]
        stop = start + F.coalesce(F.length(pair["value"]), F.lit(0))
        found = F.struct(F.lit(kind).alias("kind"), start.alias("start"), stop.alias("stop"), pair["value"].alias("value"))
        return F.struct(
            stop.alias("at"),
            F.when(pair["value"].isNotNull() & keep(pair["value"]), F.concat(state["found"], F.array(found)))
            .otherwise(state["found"])
            .alias("found"),
        )

    first = F.struct(F.lit(0).alias("at"), F.array().cast(EMPTY).alias("found"))
    spans = F.aggregate(pairs, first, step, lambda state: state["found"])
    return F.when(F.size(matches) > 0, spans).otherwise(F.array().cast(EMPTY))


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    one = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["stop"].cast("string")))
    return F.array_join(one, ",")


def of_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def by_start(spans: Column, kinds: tuple[str, ...]) -> Column:
    """Spans by start, those at the same place in the order of ``kinds``."""
    order = F.array(*map(F.lit, kinds))
    keyed = F.transform(
        spans,
        lambda s: F.struct(
            s["start"].alias("start"), F.array_position(order, s["kind"]).alias("rank"), s["stop"].alias("stop"), s["kind"].alias("kind")
        ),
    )
    return F.array_sort(keyed)


def by_kind(spans: Column, kinds: tuple[str, ...]) -> Column:
    """Spans by their place in ``kinds``, then by start."""
    order = F.array(*map(F.lit, kinds))
    keyed = F.transform(
        spans,
        lambda s: F.struct(
            F.array_position(order, s["kind"]).alias("rank"), s["start"].alias("start"), s["stop"].alias("stop"), s["kind"].alias("kind")
        ),
    )
    return F.array_sort(keyed)
