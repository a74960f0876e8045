"""Slow, scalar reference reader and writer for SAS transport (XPT) files, used to test the vectorised decoder."""

from fractions import Fraction


def _make_header_record(record_type, digits="0" * 30):
    return (
        f"HEADER RECORD*******{record_type:<8}HEADER RECORD!!!!!!!{digits}  ".encode()
    )


def _pad_to_record_length(data):
    return data + b" " * (-len(data) % 80)


def encode_number(value):
    """Encode a number or a SAS missing-value character as an 8-byte IBM hexadecimal float."""
    if isinstance(value, str):
        return value.encode() + bytes(7)
    mantissa, exponent = abs(Fraction(value)), 64
    while mantissa >= 1:
        mantissa, exponent = mantissa / 16, exponent + 1
    while 0 < mantissa < Fraction(1, 16):
        mantissa, exponent = mantissa * 16, exponent - 1
    return (
        bytes([128 * (value < 0) + exponent]) + int(mantissa * 2**56).to_bytes(7)
        if mantissa
        else bytes(8)
    )


def write_transport(variables, records):
    """Serialise record tuples to XPT bytes, with each variable defined as (name, 'number' or 'text', length)."""
    timestamp = "01JAN24:00:00:00"
    header = (
        _make_header_record("LIBRARY")
        + f"{'SAS     SAS     SASLIB  9.4     Linux':<64}{timestamp}{timestamp:<80}".encode()
    )
    header += _make_header_record(
        "MEMBER", "000000000000000001600000000140"
    ) + _make_header_record("DSCRPTR")
    header += f"{'SAS     TEST    SASDATA 9.4     Linux':<64}{timestamp}{timestamp:<80}".encode()
    header += _make_header_record("NAMESTR", f"{len(variables):010d}{'0' * 20}")
    offset = 0
    for var_num, (name, var_type, length) in enumerate(variables, 1):
        int_fields = b"".join(
            field.to_bytes(2)
            for field in (1 + (var_type == "text"), 0, length, var_num)
        )
        header += (
            int_fields
            + name.ljust(56).encode()
            + bytes(8)
            + b" " * 8
            + bytes(4)
            + offset.to_bytes(4)
            + bytes(52)
        )
        offset += length
    body = b"".join(
        (
            value.ljust(length).encode()
            if var_type == "text"
            else encode_number(value)[:length]
        )
        for record in records
        for (_, var_type, length), value in zip(variables, record, strict=True)
    )
    return (
        _pad_to_record_length(header)
        + _make_header_record("OBS")
        + _pad_to_record_length(body)
    )


def _decode_number(data):
    mantissa = Fraction(int.from_bytes(data[1:]), 256 ** (len(data) - 1))
    if not mantissa and chr(data[0]) in "._ABCDEFGHIJKLMNOPQRSTUVWXYZ":
        return None
    return float(
        mantissa * Fraction(16) ** (data[0] % 128 - 64) * (-1 if data[0] > 127 else 1)
    )


def read_transport(data):
    """Parse XPT bytes into a list of dicts. Return None if the OBS header is missing or a record is truncated."""
    header, obs_header, body = (data or b"").partition(_make_header_record("OBS"))
    if not obs_header:
        return None
    descriptors = [
        header[offset : offset + 140] for offset in range(640, len(header) - 139, 140)
    ]
    record_length = sum(int.from_bytes(descriptor[4:6]) for descriptor in descriptors)
    records = []
    while body.strip(b" "):
        if len(body) < record_length:
            return None
        records.append({})
        for descriptor in descriptors:
            field = body[: int.from_bytes(descriptor[4:6])]
            body = body[int.from_bytes(descriptor[4:6]) :]
            name = descriptor[8:16].decode().strip().lower()
            records[-1][name] = (
                field.decode().rstrip(" ")
                if descriptor[1] == 2
                else _decode_number(field)
            )
    return records
