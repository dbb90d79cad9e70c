"""Byte-level word helpers shared by the text operators; they run inside Arrow batch functions.

A batch of texts is normalised with one byte table and hashed with a few numpy passes, so
no Python object is made per word.  Word hashes are polynomials over random byte values
modulo 2**64; two different words share one with a probability of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A-Z in lower case, all other bytes as they are.
ASCII_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
# A-Z in lower case; white space (9-13) becomes a blank.
WHITE_SPACE = bytes(32 if 9 <= c <= 13 else c for c in ASCII_LOWER)
# A-Z in lower case; every ASCII character but letters and digits becomes a blank.
ALPHANUMERIC = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in ASCII_LOWER)

_WINDOW = 1 << 20
_U = np.uint64


def random_words(n: int, seed: int) -> np.ndarray:
    """``n`` fixed pseudo-random odd 64-bit numbers."""
    return np.random.Generator(np.random.PCG64(seed)).integers(0, 2**63, n, dtype=np.uint64) * _U(2) + _U(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


_BYTE_VALUES = random_words(256, 1)
_BASE = int(random_words(1, 2)[0])
_powers: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers.get("up", ())) < n:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            table = np.full(n, base, dtype=np.uint64)
            table[0] = 1
            _powers[name] = np.cumprod(table, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def _window_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    word = np.concatenate(([False], data != 32, [False]))
    edges = np.flatnonzero(word[1:] != word[:-1])
    starts, ends = edges[::2], edges[1::2]
    up, down = _power_tables(max(len(data) + 1, _WINDOW + 1))
    sums = np.concatenate(([_U(0)], np.cumsum(_BYTE_VALUES[data] * up[:len(data)], dtype=np.uint64)))
    return starts, mix((sums[ends] - sums[starts]) * down[starts])


def word_hashes(blob: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start offset and hash of every blank-separated word; works window by window, cut at blanks."""
    starts, hashes, at = [], [], 0
    while at < len(blob):
        end = at + _WINDOW
        if end < len(blob):
            end = blob.rfind(b" ", at, end) + 1 or blob.find(b" ", end) + 1 or len(blob)
        s, h = _window_words(np.frombuffer(blob, np.uint8, min(end, len(blob)) - at, at))
        starts.append(s + at)
        hashes.append(h)
        at = end
    if not starts:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return np.concatenate(starts), np.concatenate(hashes)


def text_batches(batches: Iterator[pa.RecordBatch], limit: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``limit`` bytes of ``text``, or one longer row."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            before = sizes[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(sizes, before + limit, "right")))
            yield batch.slice(at, end - at)
            at = end


def text_bytes(batch: pa.RecordBatch) -> list[bytes | None]:
    """The UTF-8 bytes of each text."""
    return batch["text"].cast(pa.binary()).to_pylist()


def batch_words(texts: list[bytes | None], table: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a batch, and the bounds of each text's words in them (one more than texts)."""
    parts = [t or b"" for t in texts]
    offsets = np.concatenate(([0], np.cumsum([len(t) + 1 for t in parts])))
    starts, hashes = word_hashes(b" ".join(parts).translate(table))
    return hashes, np.searchsorted(starts, offsets)


def list_column(arrays: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    """An Arrow list column from one numpy array per row."""
    offsets = np.concatenate(([0], np.cumsum([len(a) for a in arrays]))).astype(np.int32)
    values = np.concatenate(arrays) if arrays else np.zeros(0)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.astype(kind.to_pandas_dtype()), kind))
