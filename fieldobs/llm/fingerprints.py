"""Fingerprints that stay similar when a text is edited.

A fingerprint counts the text's byte triplets in hashed buckets and keeps two bits for each: the
quartile of its count among all buckets. A third number stands for the text's length. Two fingerprints
are compared by how far their quartiles and lengths lie apart, which is a bounded score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldobs.llm.textarrays import slices, utf8

BUCKETS = 256
#: Which bytes of a window of five make a triplet.
TRIPLETS = ((0, 1, 2), (0, 1, 3), (0, 2, 4))
#: What a step of the length (a quarter more or less) adds to the difference, up to this many steps.
LENGTH_WEIGHT, LENGTH_STEPS = 4, 16
_FURTHEST = 3 * BUCKETS + LENGTH_WEIGHT * LENGTH_STEPS


def digests(texts: pa.Array) -> np.ndarray:
    """A row of bytes for each text: its length's logarithm, then four buckets' quartiles a byte."""
    out = []
    for part in slices(pa.record_batch({"text": texts})):
        data, offsets = utf8(part.column(0))
        n, size = len(part), np.diff(offsets)
        counts = np.zeros((n, BUCKETS), dtype=np.int64)
        wide = np.concatenate([data, np.zeros(4, np.uint8)]).astype(np.uint32)
        end, owner = np.repeat(offsets[1:], size), np.repeat(np.arange(n) * BUCKETS, size)
        for k, (a, b, c) in enumerate(TRIPLETS):
            inside = np.flatnonzero(np.arange(len(data)) + c < end)
            h = (wide[inside + a] * np.uint32(0x9E3779B1) + wide[inside + b] * np.uint32(0x85EBCA77)
                 + wide[inside + c] * np.uint32(0xC2B2AE3D) + np.uint32(k * 0x27D4EB2F))
            h = (h ^ (h >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(24)
            counts += np.bincount(owner[inside] + h, minlength=n * BUCKETS).reshape(n, BUCKETS)
        ranked = np.sort(counts, axis=1)
        code = sum(counts > ranked[:, [q * BUCKETS // 4 - 1]] for q in (1, 2, 3)).astype(np.uint8)
        quartiles = code.reshape(n, -1, 4) @ np.array([1, 4, 16, 64], dtype=np.uint8)
        length = np.round(np.log(np.maximum(size, 1)) / np.log(1.25)).astype(np.uint8)
        out.append(np.column_stack([length, quartiles.astype(np.uint8)]))
    return np.concatenate(out) if out else np.zeros((0, 1 + BUCKETS // 4), np.uint8)


def likenesses(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How alike the digests in the same rows are, from 0 to 1 (equal)."""
    shifts = np.array([0, 2, 4, 6], dtype=np.uint8)
    codes = [((x[:, 1:, None] >> shifts) & 3).astype(np.int64).reshape(len(x), BUCKETS) for x in (a, b)]
    apart = np.abs(codes[0] - codes[1]).sum(axis=1)
    steps = np.minimum(np.abs(a[:, 0].astype(np.int64) - b[:, 0]), LENGTH_STEPS)
    return 1 - (apart + LENGTH_WEIGHT * steps) / _FURTHEST


def as_text(rows: np.ndarray) -> list[str]:
    return [r.tobytes().hex() for r in rows]


def fingerprint(text: Column | str) -> Column:
    """The fingerprint of a text column as hexadecimal digits. Null counts as empty."""
    @F.arrow_udf("string")
    def digest(texts: pa.Array) -> pa.Array:
        return pa.array(as_text(digests(texts)), pa.string())

    return digest(text)


def likeness(a: Column | str, b: Column | str) -> Column:
    """How alike two fingerprints are, from 0 to 1 (equal); null if either is null."""
    @F.arrow_udf("double")
    def compare(a: pa.Array, b: pa.Array) -> pa.Array:
        pairs = [(x, y) for x, y in zip(a.to_pylist(), b.to_pylist()) if x and y]
        rows = [np.frombuffer(bytes.fromhex("".join(side)), np.uint8).reshape(len(pairs), -1)
                for side in zip(*pairs)]
        scores = iter(likenesses(*rows).tolist() if pairs else ())
        return pa.array([next(scores) if x and y else None
                         for x, y in zip(a.to_pylist(), b.to_pylist())], pa.float64())

    return compare(a, b)
