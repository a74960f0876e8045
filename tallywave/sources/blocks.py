"""Decode large XPORT files stored as a table of blocks that are not aligned to record boundaries.

Each block has file_id, byte_offset and block_bytes. Records are fixed-length, so the offsets determine which
records are fully contained in a block. Those are decoded in the task that scans the block. Only the partial
records at the start and end of each block are shuffled and reassembled.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywave.runtime import (
    checkpoint_to_shared_dir,
    collect_bounded,
    shipped,
    create_small_dataframe,
)
from tallywave.sources.deliveries import RecordChunk, decode_record_chunks
from tallywave.sources.xport import MAX_HEADER_BYTES, Layout, Variable, read_layout

MAX_FILES = 2_000_000
MAX_LAYOUTS = 10_000


def _concat_bytes_by_offset(offset_col: str, data_col: str) -> Column:
    """Return an aggregate expression that concatenates a small number of byte fragments in offset order."""
    fragments = F.array_sort(F.collect_list(F.struct(offset_col, data_col)))[data_col]
    return F.aggregate(
        fragments, F.lit(b""), lambda acc, fragment: F.concat(acc, fragment)
    )


def _read_layouts(blocks: DataFrame) -> tuple[list[Layout], DataFrame]:
    """Return the distinct layouts and a broadcast table of each file's layout_no, data_start and record_length."""

    def parse_headers(headers: pa.Array) -> pa.Array:
        parsed = (read_layout(header) for header in headers.to_pylist())
        return pa.array([json.dumps(layout) for layout in parsed], pa.string())

    headers = blocks.filter(F.col("byte_offset") < MAX_HEADER_BYTES).groupBy("file_id")
    headers = headers.agg(
        _concat_bytes_by_offset("byte_offset", "block_bytes").alias("start")
    )
    files = checkpoint_to_shared_dir(
        headers.select(
            "file_id", F.arrow_udf(parse_headers, "string")("start").alias("layout")
        )
    )
    if files.count() > MAX_FILES:
        raise ValueError(
            f"Expected at most {MAX_FILES:,} files at a time, but found more."
        )
    layout_jsons = [
        row.layout
        for row in collect_bounded(
            files.select("layout").distinct(), MAX_LAYOUTS, "file layouts"
        )
    ]
    layouts = [
        Layout(
            {name: Variable(*variable) for name, variable in variables.items()},
            *layout_fields,
        )
        for variables, *layout_fields in map(json.loads, layout_jsons)
    ]
    rows = [
        (layout_json, layout_no, *layout[1:])
        for layout_no, (layout_json, layout) in enumerate(zip(layout_jsons, layouts))
    ]
    layout_lookup = create_small_dataframe(
        blocks.sparkSession,
        rows,
        "layout string, layout_no int, data_start int, record_length int",
    )
    return layouts, F.broadcast(files.join(layout_lookup, "layout").drop("layout"))


def decode_blocks(blocks: DataFrame, tags: Sequence[str] = ()) -> DataFrame:
    """Decode blocks into one row per record, using each file's own header. See `decode_deliveries` for the schema.

    Rows include file_id and the `tags` columns, which must be constant across a file's blocks. Records must be
    longer than 79 bytes, the maximum trailing padding of a file. A corrupt header raises an error.
    """
    layouts, file_layouts = _read_layouts(blocks)
    keys = ["file_id", *tags, "layout_no", "record_length"]
    body = blocks.join(file_layouts, "file_id").selectExpr(
        *keys,
        "greatest(byte_offset - data_start, 0) AS start",
        "substr(block_bytes, int(greatest(data_start - byte_offset, 0)) + 1) AS data",
    )
    body = body.withColumn(
        "head", F.expr("int(least(pmod(-start, record_length), length(data)))")
    )
    body = body.withColumn(
        "tail", F.expr("length(data) - (length(data) - head) % record_length")
    )
    aligned_expr = "substr(data, head + 1, tail - head) AS data"
    fragments_expr = "stack(2, start, substr(data, 1, head), start + tail, substr(data, tail + 1)) AS (start, data)"
    aligned_records = body.selectExpr(
        *keys, "(start + head) div record_length AS first", aligned_expr
    )
    fragments_by_record = body.selectExpr(*keys, fragments_expr).groupBy(
        *keys, F.expr("start div record_length")
    )
    reassembled_records = fragments_by_record.agg(
        _concat_bytes_by_offset("start", "data")
    )
    get_layouts = shipped(blocks.sparkSession, layouts)
    kinds = {}
    for name, variable in (
        item for layout in layouts for item in layout.variables.items()
    ):
        kinds[name] = kinds.get(name, False) or variable.is_text

    def extract_chunks(batch: pa.RecordBatch) -> Iterator[RecordChunk]:
        for row_index, (layout_no, record_offset, data) in enumerate(
            zip(batch["layout_no"], batch["first"], batch["data"])
        ):
            layout = get_layouts()[layout_no.as_py()]
            records = np.frombuffer(data.as_buffer(), np.uint8).reshape(
                -1, layout.record_length
            )
            yield RecordChunk(row_index, layout, records, record_offset.as_py())

    return decode_record_chunks(
        aligned_records.union(reassembled_records).filter(
            "length(data) >= record_length"
        ),
        extract_chunks,
        kinds,
        ["file_id", *tags],
    )
