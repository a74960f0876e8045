"""Column expressions for spans, which are structs with a `start` and an exclusive `end`. No Python UDFs are used."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_CHUNK_LENGTH = 1024


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once no matter how often the body's lambdas reference it."""
    return F.transform(F.array(value), body)[0]


def merge_overlapping_spans(spans: Column) -> Column:
    """Sort non-empty spans and merge overlaps by extending the first span of each group. Adjacent spans are not merged.

    With starts and ends sorted independently, a new group begins wherever a start is at or after the previous end.
    """

    def merge(sorted_bounds: Column) -> Column:
        by_start = sorted_bounds["by_start"]
        ends = sorted_bounds["ends"]
        first_spans = F.filter(
            by_start,
            lambda span, i: F.coalesce(
                span["start"] >= F.get(ends, i - 1), F.lit(True)
            ),
        )
        group_ends = F.filter(
            ends,
            lambda end, i: F.coalesce(
                F.get(by_start, i + 1)["start"] >= end, F.lit(True)
            ),
        )
        return F.zip_with(
            first_spans, group_ends, lambda span, end: span.withField("end", end)
        )

    def sort_bounds(input_spans: Column) -> Column:
        by_start = F.array_sort(
            input_spans,
            lambda left, right: F.signum(left["start"] - right["start"]).cast("int"),
        )
        return F.struct(
            by_start.alias("by_start"), F.array_sort(input_spans["end"]).alias("ends")
        )

    return let(let(spans, sort_bounds), merge)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Apply `merge_overlapping_spans`, then replace each span with `replacement(span)`. Offsets are in code points.

    Seeking to a code point scans from the start of the string, so the text between spans is read from short chunks.
    """

    def rebuild_text(inputs: Column) -> Column:
        chunks, merged = inputs["runs"], inputs["merged"]

        def slice_text(start: Column, end: Column) -> Column:
            first_chunk, last_chunk = (
                F.floor(offset / _CHUNK_LENGTH).cast("int") for offset in (start, end)
            )
            joined_chunks = F.array_join(
                F.slice(chunks, first_chunk + 1, last_chunk - first_chunk + 1), ""
            )
            return F.substr(
                joined_chunks,
                (start % _CHUNK_LENGTH + 1).cast("int"),
                (end - start).cast("int"),
            )

        def build_segment(span: Column, i: Column) -> Column:
            segment_end = F.coalesce(
                F.get(merged, i + 1)["start"], F.size(chunks) * _CHUNK_LENGTH
            )
            return F.concat(replacement(span), slice_text(span["end"], segment_end))

        return F.concat(
            slice_text(F.lit(0), merged[0]["start"]),
            F.array_join(F.transform(merged, build_segment), ""),
        )

    def apply_replacements(merged: Column) -> Column:
        chunks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_CHUNK_LENGTH}}}+"), 0)
        inputs = F.struct(chunks.alias("runs"), merged.alias("merged"))
        return F.when(F.size(merged) > 0, let(inputs, rebuild_text)).otherwise(text)

    return let(merge_overlapping_spans(spans), apply_replacements)
