"""Tests for span merging and replacement against pure-Python reference implementations."""

import random

from pyspark.sql import functions as F

from tallywave.llm.spans import merge_overlapping_spans, replace_spans
from tallywave.runtime import create_small_dataframe


def reference_merge_spans(spans):
    merged = []
    for kind, start, end in sorted(spans, key=lambda span: span[1]):
        if merged and start < merged[-1][2]:
            merged[-1] = (*merged[-1][:2], max(end, merged[-1][2]))
        else:
            merged.append((kind, start, end))
    return merged


def reference_mask_spans(text, spans):
    for kind, start, end in reversed(reference_merge_spans(spans)):
        text = f"{text[:start]}<{kind.upper()}>{text[end:]}"
    return text


def test_merge_and_replace_handle_nested_adjacent_and_duplicate_spans(spark):
    rng = random.Random(0)
    rows = [(None, []), ("", []), ("ab", [("B", 1, 2), ("A", 0, 1), ("C", 0, 1)])]
    for length in (1, 9, 40, 1023, 1024, 1025, 2048, 5000) * 8:
        starts = rng.choices(range(length), k=rng.randrange(12))
        ends = [min(start + rng.choice([1, 2, 5, 1100]), length) for start in starts]
        rows.append(
            (
                "".join(rng.choices("ab é😀\n\r", k=length)),
                list(zip("ABCDEFGHIJKL", starts, ends)),
            )
        )
    df = create_small_dataframe(
        spark,
        rows,
        "text string, spans array<struct<kind: string, start: long, end: long>>",
    )
    masked = replace_spans(
        df.text, df.spans, lambda span: F.format_string("<%s>", span.kind)
    )
    actual = df.select(merge_overlapping_spans(df.spans), masked).collect()
    assert actual == [
        (reference_merge_spans(spans), reference_mask_spans(text, spans))
        for text, spans in rows
    ]
