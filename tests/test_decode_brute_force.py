"""The call decoder against a row-by-row Python decoder written from the decoding rules."""

import json
import os
from decimal import Decimal, InvalidOperation

import pyarrow.parquet as pq
import pytest

from quarry.functions.calls import POSITION
from quarry.operators.calls import decode_messages

INT32 = (-2**31, 2**31 - 1)
INT64 = (-2**63, 2**63 - 1)


def _reject_constant(name):
    raise ValueError(name)


def _number(v, bounds):
    if v is None:
        return 0
    if isinstance(v, bool):
        raise ValueError("boolean")
    if isinstance(v, (int, float, Decimal)):
        d = Decimal(str(v))
    elif isinstance(v, str):
        try:
            d = Decimal(v.strip())
        except InvalidOperation:
            raise ValueError(v)
    else:
        raise ValueError("not a number")
    if not d.is_finite():
        raise ValueError("not finite")
    n = int(d)  # truncates toward zero
    if not bounds[0] <= n <= bounds[1]:
        raise ValueError("out of range")
    return n


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, Decimal)):
        return str(v)
    raise ValueError("not text")


def python_decode(value):
    """(impi_from, impi_to, call_time, call_duration, impi_from_location) or None for a bad message."""
    if value is None or value == "":
        return None
    try:
        obj = json.loads(value, parse_float=Decimal, parse_constant=_reject_constant)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    try:
        return (_text(obj.get("impiFrom")), _text(obj.get("impiTo")), _number(obj.get("callTime"), INT64),
                _number(obj.get("callDuration"), INT32), _text(obj.get("impiFromLocation")))
    except ValueError:
        return None


def folders(data_dir):
    for name in ("odd", "sf0.01", "sf0.1"):
        path = os.path.join(data_dir, name)
        if not os.path.isdir(path):
            path = os.path.join(os.path.dirname(data_dir.rstrip("/")), name)
        if os.path.isdir(path):
            yield path


@pytest.mark.parametrize("which", ["odd", "sf0.01", "sf0.1"])
def test_decoder_matches_row_by_row_python_decoder(spark, data_dir, which):
    path = next((p for p in folders(data_dir) if p.endswith(which)), None)
    if path is None:
        pytest.skip(f"no {which} tables")
    table = pq.read_table(os.path.join(path, "call_messages.parquet"), columns=["partition", "offset", "value"])
    expected = {}
    for part, off, value in zip(*(table.column(c).to_pylist() for c in ("partition", "offset", "value"))):
        expected[(part, off)] = python_decode(value)
    got = {}
    for r in decode_messages(spark.read.parquet(os.path.join(path, "call_messages.parquet")), keep=POSITION).collect():
        got[(r.partition, r.offset)] = None if r.is_bad else (
            r.impi_from, r.impi_to, r.call_time, r.call_duration, r.impi_from_location)
    diff = [(k, expected[k], got.get(k)) for k in expected if expected[k] != got.get(k)]
    assert not diff, diff[:5]
