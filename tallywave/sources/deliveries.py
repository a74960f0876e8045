"""Inspect and decode tables of XPORT deliveries: one row per delivery, with the raw file in file_bytes.

Files are inspected and decoded in the tasks that scan them. Deliveries are deduplicated using the
ledger of inspection results, so the file bytes are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import suppress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallywave.runtime import (
    MAX_BROADCAST_ROWS,
    checkpoint_to_shared_dir,
    collect_bounded,
)
from tallywave.sources.xport import (
    CARD_BYTES,
    VARIABLE_COUNT_OFFSET,
    MAX_DESCRIPTOR_BYTES,
    PREAMBLE_BYTES,
    Layout,
    UnreadableFileError,
    count_records,
    decode_numbers,
    decode_text,
    read_layout,
)

BYTES = "file_bytes"
LAYOUT = "file_variables"
RECORD_COLUMNS = {"record_no": "bigint", "n_variables": "int", "n_missing": "int"}

MAX_VARIABLES = 100_000

_BATCH_VALUES = 2_000_000


class RecordChunk(NamedTuple):
    """A byte matrix of consecutive records from one `row` of a batch, preceded by `n_before` records in the file."""

    row: int
    layout: Layout
    records: np.ndarray
    n_before: int = 0


def _split_records(data: bytes | None) -> tuple[Layout, np.ndarray]:
    layout = read_layout(data)
    n_records = count_records(layout, len(data), data)
    body = np.frombuffer(data, np.uint8)[layout.data_start :][
        : n_records * layout.record_length
    ]
    return layout, body.reshape(n_records, layout.record_length)


def _header_bytes() -> Column:
    """Return a file prefix long enough to contain all headers, based on the declared variable count."""
    n_variables = F.greatest(
        F.substring(BYTES, VARIABLE_COUNT_OFFSET + 1, 4).cast("string").try_cast("int"),
        F.lit(0),
    )
    return F.substring(
        BYTES, 1, PREAMBLE_BYTES + n_variables * MAX_DESCRIPTOR_BYTES + 2 * CARD_BYTES
    )


def _tail_bytes() -> Column:
    """Return a file suffix that starts before the trailing padding."""
    last_card = F.substring(BYTES, -CARD_BYTES, CARD_BYTES)
    return F.when(last_card == F.lit(b" " * CARD_BYTES), F.col(BYTES)).otherwise(
        last_card
    )


def inspect_deliveries(deliveries: DataFrame, weight: str | None = None) -> DataFrame:
    """Build the ledger by replacing each delivery's bytes with its inspection results. Supports streaming input.

    problem holds the error message for an unreadable file. For readable files it is null, n_records is the
    record count, variables maps each name to whether it is text, and weight_sum is the sum of the `weight`
    variable. Without `weight`, only the header and tail of each file are sent to Python.
    """
    result_schema = pa.schema(
        {
            "problem": pa.string(),
            "n_records": pa.int64(),
            "variables": pa.map_(pa.string(), pa.bool_()),
            "weight_sum": pa.float64(),
        }
    )

    def inspect_file(
        start: bytes | None, length: int | None, tail: bytes | None
    ) -> dict:
        try:
            layout = read_layout(start)
            n_records = count_records(layout, length, tail)
        except UnreadableFileError as error:
            return {"problem": str(error)}
        kinds = {name: variable.is_text for name, variable in layout.variables.items()}
        result = {"n_records": n_records, "variables": kinds}
        if kinds.get(weight) is False:
            weights = decode_numbers(
                _split_records(start)[1], [layout.variables[weight]]
            )
            if not np.isnan(weights).all():
                result["weight_sum"] = np.nansum(weights)
        return result

    def inspect_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            metadata = batch.drop_columns(BYTES)
            results = pa.RecordBatch.from_pylist(
                [inspect_file(**file_parts.as_py()) for file_parts in batch[BYTES]],
                result_schema,
            )
            yield pa.record_batch(
                metadata.columns + results.columns,
                names=metadata.column_names + results.column_names,
            )

    result_fields = StructType.fromDDL(
        "problem string, n_records bigint, variables map<string, boolean>, weight_sum double"
    )
    start = F.col(BYTES) if weight else _header_bytes()
    file_parts = F.struct(
        start.alias("start"),
        F.length(BYTES).alias("length"),
        _tail_bytes().alias("tail"),
    )
    return deliveries.withColumn(BYTES, file_parts).mapInArrow(
        inspect_batches, StructType([*deliveries.drop(BYTES).schema, *result_fields])
    )


def unreadable_deliveries(ledger: DataFrame) -> DataFrame:
    """Return the quarantined deliveries with their error messages."""
    return ledger.filter(F.col("problem").isNotNull()).drop(
        "n_records", "variables", "weight_sum"
    )


def delivery_outcomes(ledger: DataFrame, detail_cols: Sequence[str] = ()) -> DataFrame:
    """Return each file_name's total and unreadable delivery counts, and its current file_id and `detail_cols`.

    The current delivery is the readable one with the latest exported_at, with ties broken by highest file_id.
    This is a plain aggregation, so it also supports streaming input and is independent of arrival order.
    """
    candidate = F.when(
        F.col("problem").isNull(), F.struct("exported_at", "file_id", *detail_cols)
    )
    outcomes = ledger.groupBy("file_name").agg(
        F.count("*").alias("n_deliveries"),
        F.count("problem").alias("n_unreadable"),
        F.max(candidate).alias("current"),
    )
    current_cols = (
        F.col("current")[name].alias(name) for name in ("file_id", *detail_cols)
    )
    return outcomes.select("file_name", "n_deliveries", "n_unreadable", *current_cols)


def superseded_ids(ledger: DataFrame) -> DataFrame:
    """Return the file_id of each readable but superseded delivery. There are few, so anti-joining on them is cheap."""
    readable_ids = ledger.filter(F.col("problem").isNull()).select("file_id")
    return readable_ids.join(delivery_outcomes(ledger), "file_id", "left_anti")


def get_variable_types(ledger: DataFrame) -> dict[str, bool]:
    """Map each variable name in the ledger, in sorted order, to whether any file stores it as text."""
    kinds = ledger.select(F.explode("variables")).groupBy("key").agg(F.bool_or("value"))
    return dict(sorted(collect_bounded(kinds, MAX_VARIABLES, "distinct variables")))


def format_numbers_as_text(numbers: Sequence[float]) -> list[str | None]:
    """Format numbers as strings for a variable that another file stores as text. NaN becomes null."""
    return [None if np.isnan(number) else f"{number:.17g}" for number in numbers]


def _decode_batch(
    chunks: Sequence[RecordChunk],
    tags: pa.RecordBatch,
    kinds: Mapping[str, bool],
    tracked: Sequence[str],
) -> pa.RecordBatch:
    """Decode record chunks, each using its own layout, into a single batch with the columns in `kinds`."""
    column_indices = {name: index for index, name in enumerate(kinds)}
    chunk_sizes = [len(chunk.records) for chunk in chunks]
    numeric_values = np.full((len(column_indices) + 1, sum(chunk_sizes)), np.nan)
    text_values = {
        name: np.full(sum(chunk_sizes), None)
        for name, is_text in kinds.items()
        if is_text
    }
    n_missing = np.zeros(sum(chunk_sizes), np.int32)
    for (_, layout, records, _), end in zip(chunks, np.cumsum(chunk_sizes)):
        row_slice = slice(end - len(records), end)
        numeric_variables = {
            name: variable
            for name, variable in layout.variables.items()
            if not variable.is_text
        }
        values = decode_numbers(records, list(numeric_variables.values()))
        n_missing[row_slice] = np.isnan(values).sum(axis=1)
        # Unrequested variables are written to an extra last row of the matrix, which is discarded.
        numeric_values[
            [column_indices.get(name, -1) for name in numeric_variables], row_slice
        ] = values.T
        for name in text_values.keys() & layout.variables.keys():
            if name in numeric_variables:
                text_values[name][row_slice] = format_numbers_as_text(
                    numeric_values[column_indices[name], row_slice]
                )
            else:
                text_values[name][row_slice] = decode_text(
                    records, layout.variables[name]
                )
    tags = tags.take(np.repeat([chunk.row for chunk in chunks], chunk_sizes))
    columns = dict(zip(tags.column_names, tags.columns))
    columns["record_no"] = np.concatenate(
        [chunk.n_before + 1 + np.arange(len(chunk.records)) for chunk in chunks]
    )
    columns["n_variables"] = np.repeat(
        np.int32([len(chunk.layout.variables) for chunk in chunks]), chunk_sizes
    )
    columns["n_missing"] = n_missing
    if tracked:
        present_variables = [
            [name for name in tracked if name in chunk.layout.variables]
            for chunk in chunks
        ]
        columns[LAYOUT] = pa.array(present_variables, pa.list_(pa.string())).take(
            np.repeat(np.arange(len(chunks)), chunk_sizes)
        )
    for name, values in zip(kinds, numeric_values):
        columns[name] = (
            pa.array(text_values[name], pa.string())
            if kinds[name]
            else pa.array(values, mask=np.isnan(values))
        )
    return pa.record_batch(columns)


def decode_record_chunks(
    df: DataFrame,
    extract_chunks: Callable[[pa.RecordBatch], Iterator[RecordChunk]],
    kinds: Mapping[str, bool],
    tags: Sequence[str],
    tracked: Sequence[str] = (),
) -> DataFrame:
    """Decode the chunks extracted from each batch into one row per record. See `decode_deliveries` for the schema."""
    metadata_cols = RECORD_COLUMNS | ({LAYOUT: "array<string>"} if tracked else {})
    schema = StructType(
        [
            *df.select(*tags).schema,
            *StructType.fromDDL(", ".join(map(" ".join, metadata_cols.items()))),
        ]
    )
    kinds = {
        name: is_text for name, is_text in kinds.items() if name not in schema.names
    }
    for name, is_text in kinds.items():
        schema.add(name, "string" if is_text else "double")

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pending_chunks, n_values = [], 0
            for chunk in extract_chunks(batch):
                pending_chunks.append(chunk)
                n_values += len(chunk.records) * len(schema)
                if n_values >= _BATCH_VALUES:
                    yield _decode_batch(
                        pending_chunks, batch.select(tags), kinds, tracked
                    )
                    pending_chunks, n_values = [], 0
            if n_values:
                yield _decode_batch(pending_chunks, batch.select(tags), kinds, tracked)

    return df.mapInArrow(decode_batches, schema)


def decode_deliveries(
    deliveries: DataFrame,
    kinds: Mapping[str, bool],
    tags: Sequence[str],
    tracked: Sequence[str] = (),
) -> DataFrame:
    """Decode every readable file into one row per record, with a column for each variable in `kinds`.

    `kinds` maps each variable name to whether it is text. Rows include the delivery's `tags` columns,
    record_no (1-based), the file's n_variables, and n_missing (the record's count of missing numeric values).
    Variables absent from a file are null, and variables whose names collide with these columns are dropped.
    If `tracked` is given, file_variables lists the tracked variables present in the file.
    """

    def extract_chunks(batch: pa.RecordBatch) -> Iterator[RecordChunk]:
        for row_index, data in enumerate(batch[BYTES]):
            with suppress(UnreadableFileError):
                yield RecordChunk(row_index, *_split_records(data.as_py()))

    return decode_record_chunks(
        deliveries.select(*tags, BYTES), extract_chunks, kinds, tags, tracked
    )


def process_excluding_files(
    excluded_ids: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    deliveries: DataFrame,
) -> DataFrame:
    """Apply `transform` to the deliveries not listed in `excluded_ids`, without shuffling the file bytes.

    A small exclusion list is broadcast and anti-joined first, so the excluded files are never processed.
    A large one is anti-joined against the output instead.
    """
    excluded_ids = checkpoint_to_shared_dir(excluded_ids)
    if excluded_ids.count() <= MAX_BROADCAST_ROWS:
        return transform(
            deliveries.join(F.broadcast(excluded_ids), "file_id", "left_anti")
        )
    return transform(deliveries).join(excluded_ids, "file_id", "left_anti")
