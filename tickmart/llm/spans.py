"""Column expressions over spans: arrays of structs with ``start`` and an exclusive ``end``."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickmart.functions.binding import let

LengthFn = Callable[[Column], Column]

_BLOCK_SIZE = 256


def regex_spans(text: Column, pattern: str, length_fn: LengthFn = F.length) -> Column:
    """Return ``start``, ``end`` and ``value`` for each leftmost non-overlapping regex match.

    The pattern must not match the empty string. ``length_fn`` determines the unit of the offsets.
    """

    def make_span(value: Column, end: Column) -> Column:
        start = end - length_fn(value)
        return F.struct(start.alias("start"), end.alias("end"), value.alias("value"))

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        deltas = F.zip_with(
            gaps, matches, lambda gap, value: length_fn(gap) + length_fn(value)
        )
        spans = F.zip_with(matches, _prefix_sums(deltas), make_span)
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def gaps_between(spans: Column, length: Column) -> Column:
    """Return the ranges of ``0 .. length`` that no span covers. The first and last may be empty.

    With starts and ends sorted separately, the k-th end precedes the next start exactly where no
    span is open, so overlapping spans do not need to be merged.
    """
    ends = F.array_prepend(F.sort_array(spans["end"]), 0)
    starts = F.array_append(F.sort_array(spans["start"]), length.cast("int"))
    gaps = F.zip_with(
        ends, starts, lambda a, b: F.struct(a.alias("start"), b.alias("end"))
    )
    return F.filter(
        gaps, lambda gap, i: (gap["start"] < gap["end"]) | i.isin(0, F.size(spans))
    )


def total_length(spans: Column) -> Column:
    return F.aggregate(
        spans, F.lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries, preserving their order."""
    formatted = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(formatted, ",")


def _prefix_sums(numbers: Column) -> Column:
    """Compute prefix sums of a non-empty array, in blocks because each append copies the array."""

    def accumulate(values: Column) -> Column:
        def add_block(acc: Column, block_start: Column) -> Column:
            block = F.aggregate(
                F.slice(values, block_start, _BLOCK_SIZE),
                F.slice(acc, -1, 1),
                lambda totals, value: F.array_append(
                    totals, F.element_at(totals, -1) + value
                ),
            )
            return F.concat(acc, F.slice(block, 2, _BLOCK_SIZE))

        block_starts = F.sequence(F.lit(1), F.size(values), F.lit(_BLOCK_SIZE))
        return F.slice(
            F.aggregate(block_starts, F.array(F.lit(0)), add_block), 2, F.size(values)
        )

    return let(numbers, accumulate)
