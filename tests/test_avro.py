"""Avro records against bytes written out by hand and a decoder that goes byte by byte."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from rivulet.functions import avro

PROFILE = [("name", "string"), ("number", ["int", "null"]), ("colour", ["string", "null"])]
MIXED = [("a", "long"), ("b", "boolean"), ("c", ["null", "long"]), ("d", "int")]
# Zigzag numbers: 0 -> 00, -1 -> 01, 1 -> 02, 300 -> d8 04; a string is its length and its bytes.
KNOWN = [(b"\x04Al\x00\xd8\x04\x00\x06red", ("Al", 300, "red")), (b"\x00\x02\x02", ("", None, None)),
         (b"\x04\xc3\xa9\x00\x01\x02", ("é", -1, None))]
BROKEN = [b"", b"\x04A", b"\x04Al\x00\xd8", b"\x00\x02\x02\x00", b"\x00\x04\x02", b"\x01\x02\x02", b"\x04\xc3\x28\x02\x02",
          b"\x00\x00\xff\xff\xff\xff\x7f\x02", None]


def plain(buf, fields):
    """The fields of ``buf`` as Python values, or None if it is not one record."""
    at = 0

    def number(most):
        nonlocal at
        raw = 0
        for k in range(most):
            byte = buf[at]
            at += 1
            raw |= (byte & 0x7F) << 7 * k
            if byte < 0x80:
                if raw >= 1 << 64:
                    raise ValueError
                return raw >> 1 if raw % 2 == 0 else -(raw >> 1) - 1
        raise ValueError

    out = []
    try:
        for _, kind in fields:
            if isinstance(kind, list):
                branch = number(10)
                if branch < 0:
                    raise ValueError
                kind = kind[branch]
            if kind == "null":
                out.append(None)
            elif kind == "string":
                n = number(10)
                if n < 0 or at + n > len(buf):
                    raise ValueError
                out.append(buf[at:at + n].decode())
                at += n
            elif kind == "boolean":
                out.append({0: False, 1: True}[buf[at]])
                at += 1
            else:
                out.append(number(5 if kind == "int" else 10))
                if kind == "int" and not -2**31 <= out[-1] < 2**31:
                    raise ValueError
        return tuple(out) if at == len(buf) else None
    except (IndexError, KeyError, ValueError):
        return None


def test_profiles_decode_and_encode_as_written_by_hand(spark):
    rows = [(i, p) for i, p in enumerate([p for p, _ in KNOWN] + BROKEN)]
    out = avro.with_decoded_record(spark.createDataFrame(rows, "i int, payload binary"), "payload", PROFILE)
    got = {r["i"]: None if r["record"] is None else tuple(r["record"]) for r in out.collect()}
    assert got == {i: KNOWN[i][1] if i < len(KNOWN) else None for i, _ in rows}
    encoded = out.where("record is not null").select("i", avro.to_avro_record(out["record"], PROFILE).alias("p"))
    assert {r["i"]: bytes(r["p"]) for r in encoded.collect()} == {i: p for i, (p, _) in enumerate(KNOWN)}


@pytest.mark.parametrize("fields", [PROFILE, MIXED])
def test_random_and_damaged_records_decode_like_a_plain_decoder(fields):
    rng, rows = random.Random(1), []
    for _ in range(3000):
        rows.append([{"string": "".join(rng.choice("aé漢😀") for _ in range(rng.randrange(80))), "boolean": rng.random() < 0.5,
                      "int": rng.randrange(-2**31, 2**31) >> rng.randrange(32), "long": rng.randrange(-2**63, 2**63) >> rng.randrange(64)}[avro._base(kind)]
                     if not isinstance(kind, list) or rng.random() < 0.7 else None for _, kind in fields])
    types = {"string": pa.string(), "boolean": pa.bool_(), "int": pa.int32(), "long": pa.int64()}
    columns = [pa.array(c, types[avro._base(kind)]) for c, (_, kind) in zip(zip(*rows), fields)]
    payloads = avro.encode_records(columns, fields).to_pylist()
    assert [plain(p, fields) for p in payloads] == [tuple(r) for r in rows]
    damaged = [bytes(rng.randrange(256) if rng.random() < 0.1 else b for b in p[:rng.randrange(1, len(p) + 9)]) for p in payloads]
    for given in (payloads, damaged):
        ok, columns = avro.decode_records(pa.array(given, pa.binary())[5:], fields)

        def text(value):
            return value.decode("utf-8", "replace") if isinstance(value, bytes) else value

        for valid, values, payload in zip(ok, zip(*(c.to_pylist() for c in columns)), given[5:]):
            expected = plain(payload, fields)
            if expected is not None:
                assert valid and tuple(map(text, values)) == expected
            elif valid:  # only a string that is not UTF-8 is left to find
                assert any("�" in text(v) for v in values if isinstance(v, bytes))
