"""A minimal parser for the XPORT version 5 transport format, used by tasks to decode bytes into columns.

A file consists of 80-byte header cards, one descriptor per variable, fixed-length records and trailing
space padding. Numbers are big-endian IBM hexadecimal floats, truncated to between 2 and 8 bytes.
"""

from __future__ import annotations

import struct
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

CARD_BYTES = 80
PREAMBLE_BYTES = 8 * CARD_BYTES
VARIABLE_COUNT_OFFSET = 7 * CARD_BYTES + 54
MAX_DESCRIPTOR_BYTES = 140
MAX_HEADER_BYTES = PREAMBLE_BYTES + 9999 * MAX_DESCRIPTOR_BYTES + 2 * CARD_BYTES

# Descriptor fields to unpack: type (1 = numeric, 2 = text), length, name and byte offset in the record.
_DESCRIPTOR_FORMAT = ">h2xh2x8s68xi"
_MISSING_MARKERS = np.frombuffer(b"._ABCDEFGHIJKLMNOPQRSTUVWXYZ", np.uint8)
_IS_MISSING_MARKER = np.isin(np.arange(256), _MISSING_MARKERS)


class UnreadableFileError(ValueError):
    """Raised when the input is not a complete, valid XPORT file. The message gives the reason."""


class Variable(NamedTuple):
    is_text: bool
    position: int
    length: int


class Layout(NamedTuple):
    """A file's variables keyed by lowercase name, with its data offset and record length."""

    variables: dict[str, Variable]
    data_start: int
    record_length: int


def _has_card(data: bytes, offset: int, card_type: bytes) -> bool:
    return data.startswith(
        b"HEADER RECORD*******" + card_type.ljust(8) + b"HEADER RECORD!!!!!!!", offset
    )


def _descriptor_offsets(data: bytes | None) -> range:
    if not data:
        raise UnreadableFileError("no content")
    if not _has_card(data, 0, b"LIBRARY"):
        raise UnreadableFileError("not a transport file")
    if len(data) < PREAMBLE_BYTES:
        raise UnreadableFileError("header cut off")
    descriptor_size = data[3 * CARD_BYTES + 74 : 3 * CARD_BYTES + 78]
    n_variables = data[VARIABLE_COUNT_OFFSET : VARIABLE_COUNT_OFFSET + 4]
    has_cards = _has_card(data, 3 * CARD_BYTES, b"MEMBER") and _has_card(
        data, 7 * CARD_BYTES, b"NAMESTR"
    )
    if not (
        has_cards
        and descriptor_size in (b"0136", b"0140")
        and n_variables.isdigit()
        and int(n_variables) > 0
    ):
        raise UnreadableFileError("header damaged")
    return range(
        PREAMBLE_BYTES,
        PREAMBLE_BYTES + int(n_variables) * int(descriptor_size),
        int(descriptor_size),
    )


def header_length(data: bytes | None) -> int:
    """Compute the total header length from the first `PREAMBLE_BYTES` bytes of a file."""
    descriptors_end = _descriptor_offsets(data).stop
    return descriptors_end + -descriptors_end % CARD_BYTES + CARD_BYTES


def read_layout(data: bytes | None) -> Layout:
    """Parse the file layout from the headers at the start of `data`."""
    data_start = header_length(data)
    if len(data) < data_start:
        raise UnreadableFileError("header cut off")
    descriptors = [
        struct.unpack_from(_DESCRIPTOR_FORMAT, data, offset)
        for offset in _descriptor_offsets(data)
    ]
    record_length = sum(length for _, length, _, _ in descriptors)
    variables = {}
    for type_code, length, name, position in descriptors:
        has_valid_length = (type_code == 1 and 2 <= length <= 8) or (
            type_code == 2 and length > 0
        )
        if not (has_valid_length and 0 <= position <= record_length - length):
            raise UnreadableFileError("variable descriptor damaged")
        variables.setdefault(
            name.decode("latin-1").rstrip(" \0").lower(),
            Variable(type_code == 2, position, length),
        )
    if not _has_card(data, data_start - CARD_BYTES, b"OBS"):
        raise UnreadableFileError("header damaged")
    return Layout(variables, data_start, record_length)


def count_records(layout: Layout, file_length: int, tail: bytes) -> int:
    """Count the records in a file that ends with `tail`, ignoring trailing padding."""
    content_end = file_length - len(tail) + len(tail.rstrip(b" "))
    n_records = max(0, -((layout.data_start - content_end) // layout.record_length))
    if layout.data_start + n_records * layout.record_length > file_length:
        raise UnreadableFileError("last record cut off")
    return n_records


def decode_numbers(records: np.ndarray, variables: Sequence[Variable]) -> np.ndarray:
    """Decode IBM floats into a records-by-variables matrix of the nearest doubles. Missing values become NaN."""
    positions = np.array([variable.position for variable in variables], np.intp)
    unused_bits = np.array(
        [64 - 8 * variable.length for variable in variables], np.uint64
    )
    raw_bytes = records.take(
        (positions[:, None] + np.arange(8)).ravel(), axis=1, mode="clip"
    )
    words = raw_bytes.view(">u8") >> unused_bits << unused_bits
    sign_exponent = (words >> np.uint64(56)).astype(np.int32)
    fraction = (words & np.uint64(2**56 - 1)).astype(np.int64)
    values = np.ldexp(
        np.where(sign_exponent > 127, -fraction, fraction).astype(np.float64),
        4 * ((sign_exponent & 127) - 64) - 56,
    )
    values[(fraction == 0) & _IS_MISSING_MARKER[sign_exponent]] = np.nan
    return values


def decode_text(records: np.ndarray, variable: Variable) -> list[str]:
    """Decode one text variable from every record, stripping trailing spaces."""
    width = variable.length
    concatenated = (
        records[:, variable.position : variable.position + width]
        .tobytes()
        .decode("latin-1")
    )
    return [
        concatenated[start : start + width].rstrip(" ")
        for start in range(0, len(concatenated), width)
    ]
