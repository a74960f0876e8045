"""A splittable Spark data source for a single large XPORT file, such as a full wave."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import DoubleType, LongType, StringType, StructType

from tallywave.sources.files import qualify_path
from tallywave.sources.xport import (
    CARD_BYTES,
    PREAMBLE_BYTES,
    Layout,
    count_records,
    decode_numbers,
    decode_text,
    header_length,
    read_layout,
)

SPLIT_BYTES = 64 << 20
_BATCH_BYTES = 8 << 20


def _open(path: str) -> pa.NativeFile:
    file_system, file_path = FileSystem.from_uri(path)
    return file_system.open_input_file(file_path)


def _read_file_metadata(path: str) -> tuple[Layout, int]:
    """Return the layout and record count, reading only the file's header and tail."""
    with _open(path) as file:
        layout = read_layout(
            file.read_at(header_length(file.read_at(PREAMBLE_BYTES, 0)), 0)
        )
        tail_length = min(file.size(), layout.record_length + CARD_BYTES)
        return layout, count_records(
            layout, file.size(), file.read_at(tail_length, file.size() - tail_length)
        )


class XportReader(DataSourceReader):
    """A partitioned XPORT reader. Records are fixed-length, so each task seeks directly to its record range."""

    def __init__(self, path: str, names: Sequence[str], split_bytes: int):
        self.path = path
        self.names = names
        self.split_bytes = split_bytes
        self.layout, self.n_records = _read_file_metadata(path)

    def _divide(self, record_range: range, target_bytes: int) -> list[range]:
        step = max(1, target_bytes // self.layout.record_length)
        return [
            record_range[start : start + step]
            for start in range(0, len(record_range), step)
        ]

    def partitions(self) -> list[InputPartition]:
        return [
            InputPartition(split)
            for split in self._divide(range(self.n_records), self.split_bytes)
            or [range(0)]
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        variables, data_start, record_length = self.layout
        text_cols = [
            name for name in self.names if name in variables and variables[name].is_text
        ]
        numeric_cols = [
            name for name in self.names if name in variables and name not in text_cols
        ]
        with _open(self.path) as file:
            for batch_range in self._divide(partition.value, _BATCH_BYTES):
                data = file.read_at(
                    len(batch_range) * record_length,
                    data_start + batch_range.start * record_length,
                )
                records = np.frombuffer(data, np.uint8).reshape(
                    len(batch_range), record_length
                )
                numeric_values = decode_numbers(
                    records, [variables[name] for name in numeric_cols]
                ).T.copy()
                columns = {
                    name: pa.array(values, mask=np.isnan(values))
                    for name, values in zip(numeric_cols, numeric_values)
                }
                columns |= {
                    name: pa.array(decode_text(records, variables[name]))
                    for name in text_cols
                }
                columns["record_no"] = pa.array(
                    np.arange(batch_range.start, batch_range.stop) + 1
                )
                yield pa.record_batch({name: columns[name] for name in self.names})


class XportSource(DataSource):
    """The data source for `spark.read.format("xport")`. Options: `columns` (comma-separated) and `split_bytes`."""

    @classmethod
    def name(cls) -> str:
        return "xport"

    def schema(self) -> StructType:
        variables = _read_file_metadata(self.options["path"])[0].variables
        schema = StructType().add("record_no", LongType())
        for name in (
            self.options["columns"].lower().split(",")
            if "columns" in self.options
            else variables
        ):
            if name in variables:
                schema.add(
                    name, StringType() if variables[name].is_text else DoubleType()
                )
        return schema

    def reader(self, schema: StructType) -> XportReader:
        return XportReader(
            self.options["path"],
            schema.names,
            int(self.options.get("split_bytes", SPLIT_BYTES)),
        )


def read_xport(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] | None = None,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Read an XPORT file into a DataFrame with record_no (1-based) and lowercase variable names.

    If `columns` is given, only those variables are read, and any that are absent from the file are ignored.
    """
    spark.dataSource.register(XportSource)
    reader = spark.read.format(XportSource.name()).option("split_bytes", split_bytes)
    if columns is not None:
        reader = reader.option("columns", ",".join(columns))
    return reader.load(qualify_path(spark, path))
