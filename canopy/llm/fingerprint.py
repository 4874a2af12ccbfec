"""Locality-sensitive document fingerprints from quartiles of byte-triplet counts.

The triplets within each window of a text's UTF-8 bytes are hashed into
buckets. The digest keeps, for every bucket, the quartile of its count among
all buckets, and the text's length on a logarithmic scale. Texts that share
much content fill the same buckets, so the distance of two digests grows
slowly with edits. The distance is bounded, which turns it into a likeness
from 0 to 1.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canopy.session import materialize

BUCKETS = 1024
_MIX = np.random.default_rng(7).integers(1, 2**31, size=(3, 256), dtype=np.uint32) | np.uint32(1)
#: Offsets of the second and third byte of a triplet from the first.
TRIPLETS = ((1, 2), (1, 3), (2, 3))
LENGTH_WEIGHT = 4


def fingerprint(text: str | None, buckets: int = BUCKETS) -> bytes:
    """The digest of a text: two bits for each bucket, then one byte for the length. Null counts as empty."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)
    counts = np.zeros(buckets, dtype=np.int64)
    for start in range(0, len(data), 1 << 20):
        block = data[start : start + (1 << 20) + 3]
        for salt, (second, third) in enumerate(TRIPLETS):
            n = min(1 << 20, len(block) - third)
            if n > 0:
                mixed = _MIX[0][block[:n]] + _MIX[1][block[second : second + n]] * np.uint32(3 + 2 * salt) + _MIX[2][block[third : third + n]]
                counts += np.bincount((mixed * np.uint32(0x9E3779B1)) >> np.uint32(32 - buckets.bit_length() + 1), minlength=buckets)
    cuts = np.partition(counts, (buckets // 4, buckets // 2, 3 * buckets // 4))[[buckets // 4, buckets // 2, 3 * buckets // 4]]
    codes = (counts[:, None] > cuts).sum(axis=1).astype(np.uint8).reshape(-1, 4)
    packed = codes[:, 0] | codes[:, 1] << 2 | codes[:, 2] << 4 | codes[:, 3] << 6
    return packed.tobytes() + bytes([min(255, round(8 * np.log2(len(data) + 1)))])


_CODES = np.array([[b >> s & 3 for s in (0, 2, 4, 6)] for b in range(256)], dtype=np.int8)


def likeness(a: bytes, b: bytes) -> float:
    """1 for equal digests, down to 0 for opposite quartiles in every bucket and far lengths."""
    x, y = np.frombuffer(a, dtype=np.uint8), np.frombuffer(b, dtype=np.uint8)
    body = int(np.abs(_CODES[x[:-1]] - _CODES[y[:-1]]).sum())
    length = min(LENGTH_WEIGHT * abs(int(x[-1]) - int(y[-1])) // 8, 4 * LENGTH_WEIGHT)
    return 1 - (body + length) / (12 * (len(a) - 1) + 4 * LENGTH_WEIGHT)


def splice(text: str, following: str) -> str:
    """The text with its last half replaced by as many first characters of ``following``, or all of them."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


_OUT = "doc_id long, n_chars long, edited_sha256 string, fingerprint binary, edited_fingerprint binary, near_edited double, near_next double"
_FIELDS = {"doc_id": pa.int64(), "n_chars": pa.int64(), "edited_sha256": pa.string(), "fingerprint": pa.binary(), "edited_fingerprint": pa.binary(), "near_edited": pa.float64(), "near_next": pa.float64()}
_EDGE = {"part": pa.int32(), "side": pa.int32(), "text": pa.string()}


def compare(doc_id: int | None, text: str, own: bytes, following: str, next_print: bytes) -> tuple:
    """One result row: a document against its spliced text and against the next document."""
    edited = splice(text, following)
    edited_print = fingerprint(edited)
    return (doc_id, len(text), hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(), own, edited_print, likeness(own, edited_print), likeness(own, next_print))


def _batch(rows: list[tuple], fields: dict) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in fields]
    return pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(columns, fields.values())], list(fields))


def fingerprint_neighbours(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and compare it with its spliced text and the next document, in descending ``doc_id``.

    The order is made by one range partitioning. Only the first and last row
    of each partition need a neighbour from elsewhere, so those rows alone are
    stored with their text and matched afterwards. Rows with equal ids follow
    each other in the order of their texts' hashes; null ids come last.
    """
    from pyspark import TaskContext

    def run(batches):
        part, held = TaskContext.get().partitionId(), None
        fields = _FIELDS | _EDGE
        none = (None,) * (len(_FIELDS) - 1)
        for batch in batches:
            out = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                text = text or ""
                own = fingerprint(text)
                if held is None:
                    out.append((doc_id, *none, part, 0, text))
                else:
                    out.append((*compare(*held, text, own), part, None, None))
                held = (doc_id, text, own)
            yield _batch(out, fields)
        if held is not None:
            yield _batch([(held[0], *none, part, 1, held[1])], fields)

    def finish(batches):
        for batch in batches:
            rows = zip(*(c.to_pylist() for c in batch.columns))
            yield _batch([compare(i, text, fingerprint(text), after, fingerprint(after)) for i, text, after in rows], _FIELDS)

    order = [F.col("doc_id").desc_nulls_last(), F.xxhash64("text").desc()]
    source = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    dealt = source.repartitionByRange(*order).sortWithinPartitions(*order)
    stored = materialize(dealt.mapInArrow(run, _OUT + ", part int, side int, text string"), "fingerprints")

    edges = stored.where("side IS NOT NULL")
    starts = edges.where("side = 0").select("part", F.col("text").alias("_after"))
    parts = starts.select("part")
    following = Window.orderBy("part")  # one row per partition that has rows
    links = parts.select(F.col("part").alias("_part"), F.lead("part").over(following).alias("_to"), F.min("part").over(Window.partitionBy()).alias("_first"))
    links = links.select("_part", F.coalesce("_to", "_first").alias("_to"))
    ends = edges.where("side = 1").join(links, F.col("part") == F.col("_part")).select("doc_id", "text", "_to")
    joined = ends.join(starts, ends["_to"] == starts["part"]).select("doc_id", "text", "_after")
    found = stored.where("side IS NULL").select(*_FIELDS).unionByName(joined.mapInArrow(finish, _OUT))
    return found.withColumns({name: F.lower(F.hex(name)) for name in ("fingerprint", "edited_fingerprint")})
