"""Avro binary encoding of flat records, as column functions over Arrow arrays.

Message payloads carry one Avro-encoded record of a known flat schema
(fields of type int, long, string or boolean, or a union of one of those
with null).  All records of an Arrow batch are decoded or encoded together,
field by field: each keeps a position in its payload, and a step reads or
writes one byte of all of them.  A payload decodes only if it is exactly one
record: every byte used, every string valid UTF-8, every int within 32 bits
and every union branch known.
"""

from __future__ import annotations

from typing import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A field is (name, type) where type is "int", "long", "string", "boolean",
# or a two-element list with "null", in the declared branch order.
Field = tuple[str, "str | list[str]"]

SPARK_TYPES = {"int": T.IntegerType(), "long": T.LongType(), "string": T.StringType(),
               "boolean": T.BooleanType()}
#: Bytes that a number may take.
MOST_BYTES = {"int": 5, "long": 10}


def _base(kind: str | list[str]) -> str:
    return next(k for k in kind if k != "null") if isinstance(kind, list) else kind


def record_type(fields: Sequence[Field]) -> T.StructType:
    return T.StructType([T.StructField(name, SPARK_TYPES[_base(kind)]) for name, kind in fields])


def _bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary or string column and the bounds of its values."""
    column = column.cast(pa.large_binary())
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8), bounds


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of all bytes of some ranges, one range after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)


class _Reader:
    """Payloads with a position in each; ``ok`` tells which are valid so far."""

    def __init__(self, payloads: pa.Array):
        self.data, bounds = _bytes(payloads)
        self.at, self.end = bounds[:-1].copy(), bounds[1:]
        self.ok = ~payloads.is_null().to_numpy(zero_copy_only=False)

    def number(self, wanted: np.ndarray, most: int) -> np.ndarray:
        """Zigzag numbers of up to ``most`` bytes from the ``wanted`` payloads, 0 elsewhere."""
        value, going = np.zeros(len(self.at), np.uint64), wanted & self.ok
        for k in range(most):
            self.ok &= ~going | (self.at < self.end)
            going &= self.ok
            rows = np.flatnonzero(going)
            byte = self.data[self.at[rows]]
            value[rows] |= (byte & 0x7F).astype(np.uint64) << np.uint64(7 * k)
            self.at[rows] += 1
            if k == 9:
                self.ok[rows[byte > 1]] = False
            going[rows[byte < 0x80]] = False
            if not going.any():
                break
        self.ok &= ~going
        return (value >> np.uint64(1)).astype(np.int64) ^ -(value & np.uint64(1)).astype(np.int64)

    def value(self, kind: str, wanted: np.ndarray) -> pa.Array:
        """The next values of the ``wanted`` payloads, null elsewhere; strings as bytes."""
        number = self.number(wanted, 1 if kind == "boolean" else MOST_BYTES.get(kind, 10))
        if kind == "boolean":
            # One byte, 0 or 1, which as a zigzag number is 0 or -1.
            self.ok &= ~wanted | (number == 0) | (number == -1)
            return pa.array(number != 0, mask=~(wanted & self.ok))
        if kind == "int":
            self.ok &= ~wanted | ((number >= -(1 << 31)) & (number < 1 << 31))
            return pa.array(np.where(self.ok, number, 0).astype(np.int32), mask=~(wanted & self.ok))
        if kind == "long":
            return pa.array(number, mask=~(wanted & self.ok))
        if kind != "string":
            raise ValueError(f"unsupported Avro type {kind}")
        self.ok &= ~wanted | ((number >= 0) & (number <= self.end - self.at))
        lengths = np.where(wanted & self.ok, number, 0)
        bounds = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
        held = pa.BinaryArray.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(bounds), pa.py_buffer(
            self.data[_ranges(self.at, lengths)])])
        self.at += lengths
        return pc.if_else(pa.array(wanted & self.ok), held, None)


def decode_records(payloads: pa.Array, fields: Sequence[Field]) -> tuple[np.ndarray, list[pa.Array]]:
    """Which payloads are exactly one record, and a column for each field.
    Strings are bytes that may still be invalid UTF-8."""
    reader, columns = _Reader(payloads), []
    for _, kind in fields:
        wanted = reader.ok.copy()
        if isinstance(kind, list):
            branch = reader.number(wanted, 10)
            reader.ok &= (branch >= 0) & (branch < len(kind))
            wanted = reader.ok & (branch == kind.index(_base(kind)))
        columns.append(reader.value(_base(kind), wanted))
    return reader.ok & (reader.at == reader.end), columns


def _numbers(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Zigzag numbers as rows of ten bytes, and how many of them count."""
    raw = (values.astype(np.int64) << 1 ^ values.astype(np.int64) >> 63).view(np.uint64)
    digits = raw[:, None] >> (np.arange(10, dtype=np.uint64) * np.uint64(7))
    lengths = np.maximum((digits != 0).sum(axis=1), 1)
    more = np.arange(10) < lengths[:, None] - 1
    return (digits & np.uint64(0x7F) | np.where(more, np.uint64(0x80), np.uint64(0))).astype(np.uint8), lengths


def encode_records(columns: Sequence[pa.Array], fields: Sequence[Field]) -> pa.Array:
    """One payload for each row of ``columns``; a null is only valid in a union with null."""
    n = len(columns[0])
    pieces: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []  # bytes, start and length for each row

    def put(rows: np.ndarray, lengths: np.ndarray) -> None:
        pieces.append((rows.ravel(), np.arange(n) * rows.shape[1], lengths))

    for column, (name, kind) in zip(columns, fields):
        there = column.is_valid().to_numpy(zero_copy_only=False)
        if isinstance(kind, list):
            put(*_numbers(np.where(there, kind.index(_base(kind)), kind.index("null"))))
        elif not there.all():
            raise ValueError(f"{name} is null in some records")
        if _base(kind) == "string":
            data, bounds = _bytes(column)
            lengths = np.where(there, np.diff(bounds), 0)
            digits, used = _numbers(lengths)
            put(digits, used * there)
            pieces.append((data, bounds[:-1], lengths))
        elif _base(kind) == "boolean":
            put(column.fill_null(False).to_numpy(zero_copy_only=False).astype(np.uint8)[:, None], there.astype(np.int64))
        else:
            digits, used = _numbers(column.cast(pa.int64()).fill_null(0).to_numpy(zero_copy_only=False))
            put(digits, used * there)
    bounds = np.concatenate([[0], np.cumsum(sum(lengths for _, _, lengths in pieces))])
    out, at = np.empty(bounds[-1], np.uint8), bounds[:-1].copy()
    for data, starts, lengths in pieces:
        out[_ranges(at, lengths)] = data[_ranges(starts, lengths)]
        at += lengths
    return pa.BinaryArray.from_buffers(pa.binary(), n, [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(out)])


def with_decoded_by_key(df: DataFrame, key: str, payload: str,
                        schemas: dict[str, Sequence[Field]]) -> DataFrame:
    """Decode each payload with the schema chosen by its ``key`` value (a
    topic, say) in one pass.  Adds every schema's fields (null for the other
    schemas' fields), and ``_valid``, which tells whether the payload decoded.
    """
    union = {field[0]: field for fields in schemas.values() for field in fields}
    kinds = record_type(list(union.values()))
    raw = T.StructType([T.StructField("_valid", T.BooleanType()), *(
        T.StructField(f.name, T.BinaryType() if f.dataType == T.StringType() else f.dataType) for f in kinds)])

    def decode(keys: pa.Array, payloads: pa.Array) -> pa.Array:
        valid, made = np.zeros(len(keys), bool), {}
        for value, fields in schemas.items():
            ok, columns = decode_records(pc.if_else(pc.fill_null(pc.equal(keys, value), False), payloads, None), fields)
            valid |= ok
            for (name, _), column in zip(fields, columns):
                made[name] = column if name not in made else pc.coalesce(made[name], column)
        return pa.StructArray.from_arrays([pa.array(valid), *(made[name] for name in union)], ["_valid", *union])

    # A deterministic function would run once for a filter on its result and again for the result.
    once = F.arrow_udf(decode, raw).asNondeterministic()
    staged = df.withColumn("_decoded", once(F.col(key), F.col(payload)))
    fields = {f.name: F.col(f"_decoded.{f.name}").cast(f.dataType) for f in kinds}
    valid = F.col("_decoded._valid")
    for f in kinds:
        if f.dataType == T.StringType():
            valid &= F.coalesce(F.is_valid_utf8(fields[f.name]), F.lit(True))
    return staged.select("*", valid.alias("_valid")).select(
        *df.columns, "_valid", *[F.when(F.col("_valid"), value).alias(name) for name, value in fields.items()])


def with_decoded_record(df: DataFrame, payload: str, fields: Sequence[Field],
                        name: str = "record") -> DataFrame:
    """Add ``name``: the payload decoded into a struct of the record's
    fields, null when the payload is not exactly one valid record."""
    names = [f"_field_{n}" for n, _ in fields]
    staged = with_decoded_by_key(df.withColumn("_key", F.lit("")), "_key", payload,
                                 {"": [(n, kind) for n, (_, kind) in zip(names, fields)]})
    record = F.when(F.col("_valid"), F.struct(*[F.col(n).alias(f[0]) for n, f in zip(names, fields)]))
    return staged.withColumn(name, record).drop("_key", "_valid", *names)


def to_avro_record(struct: Column, fields: Sequence[Field]) -> Column:
    """Encode a struct column whose fields match ``fields`` as Avro binary."""
    def encode(records: pa.Array) -> pa.Array:
        return encode_records([records.field(name) for name, _ in fields], fields)

    return F.arrow_udf(encode, T.BinaryType())(struct)
