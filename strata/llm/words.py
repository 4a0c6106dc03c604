"""Words of whole text batches as 64-bit hashes, without a Python object per word.

An Arrow string column keeps all its texts in one byte buffer. Word ends are found with a
table over the 256 byte values, and each word's hash is a difference of running sums over
that buffer, so a task handles a batch of documents with a few array operations. Every
separator used here is an ASCII byte, so the bytes of a multi-byte character always stay
inside one word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# A fixed odd multiplier, its inverse modulo 2**64, and the number of bytes hashed at a time.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPAN = 1 << 18

_BYTE_VALUES = np.random.Generator(np.random.PCG64(7)).integers(
    1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_POWERS = np.ones(_SPAN + 1, np.uint64)
_POWERS[1:] = np.cumprod(np.full(_SPAN, _BASE, np.uint64))
_INVERSES = np.ones(_SPAN + 1, np.uint64)
_INVERSES[1:] = np.cumprod(np.full(_SPAN, _INVERSE, np.uint64))


def _in_words(separators: list[tuple[int, int]]) -> np.ndarray:
    table = np.ones(256, bool)
    for first, last in separators:
        table[first:last + 1] = False
    return table


# Words end at a space or one of the five ASCII control characters from tab to carriage return.
SPACED = _in_words([(0x20, 0x20), (0x09, 0x0D)])
# Words are runs of ASCII letters and digits and of everything beyond ASCII.
ALPHANUMERIC = _in_words([(0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F)])


def mix(keys: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    out = keys >> np.uint64(30)
    out ^= keys
    out *= np.uint64(0xBF58476D1CE4E5B9)
    shifted = out >> np.uint64(27)
    out ^= shifted
    out *= np.uint64(0x94D049BB133111EB)
    np.right_shift(out, np.uint64(31), out=shifted)
    out ^= shifted
    return out


@dataclass
class Words:
    """The words of a batch: ``hashes`` and byte ranges ``starts``/``ends`` in ``data``.

    Document ``i`` owns words ``offsets[i]`` to ``offsets[i + 1]`` and bytes ``places[i]`` to
    ``places[i + 1]``.
    """

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    places: np.ndarray
    data: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def documents(self) -> np.ndarray:
        """The document of every word."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts())

    def without(self, document: int, hit: np.ndarray) -> str:
        """A document's text without the words marked in ``hit``, nor what stands between two
        neighbouring ones."""
        start, first = int(self.places[document]), int(self.offsets[document])
        data = self.data[start:self.places[document + 1]].tobytes()
        turns = np.flatnonzero(np.diff(hit, prepend=False, append=False)).reshape(-1, 2)
        parts, at = [], 0
        for low, high in turns.tolist():
            parts.append(data[at:int(self.starts[first + low]) - start])
            at = int(self.ends[first + high - 1]) - start
        return b"".join([*parts, data[at:]]).decode()


def text_buffer(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a string or binary column; a null is an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks() if texts.num_chunks != 1 else texts.chunk(0)
    if isinstance(texts, pa.ChunkedArray):
        texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.string())
    if texts.null_count:
        texts = texts.fill_null("" if not pa.types.is_binary(texts.type) else b"")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, places, data = texts.buffers()
    offsets = np.frombuffer(places, np.int64 if wide else np.int32)[
        texts.offset:texts.offset + len(texts) + 1].astype(np.int64) if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def small_batches(batches: Iterable[pa.RecordBatch], text: str = "text",
                  limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``limit`` bytes of text, or of one row."""
    for batch in batches:
        places, at = text_buffer(batch[text])[1], 0
        while at < len(batch):
            stop = max(at + 1, int(np.searchsorted(places, places[at] + limit, side="right")) - 1)
            yield batch.slice(at, stop - at)
            at = stop


def _hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                 values: np.ndarray) -> np.ndarray:
    """A hash of every byte range; the ranges are in order and do not overlap."""
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        base = starts[at]
        stop = int(np.searchsorted(ends, base + _SPAN, side="right"))
        if stop <= at:  # one range longer than the span: hash it piece by piece
            key = np.uint64(0)
            for low in range(int(base), int(ends[at]), _SPAN):
                part = data[low:min(low + _SPAN, int(ends[at]))]
                key = mix(np.array([key], np.uint64) + np.sum(
                    values[part] * _POWERS[:len(part)], dtype=np.uint64))[0]
            out[at] = key
            at += 1
            continue
        span = data[base:ends[stop - 1]]
        sums = np.zeros(len(span) + 1, np.uint64)
        np.cumsum(values[span] * _POWERS[:len(span)], out=sums[1:])
        low, high = starts[at:stop] - base, ends[at:stop] - base
        out[at:stop] = (sums[high] - sums[low]) * _INVERSES[low]
        at = stop
    return mix(out + (ends - starts).astype(np.uint64))


def split_words(texts: pa.Array | pa.ChunkedArray, kind: np.ndarray = SPACED,
                lower: bool = True) -> Words:
    """The words of every text; ``lower`` makes A-Z equal a-z and leaves other letters alone."""
    data, places = text_buffer(texts)
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = (kind[_LOWER] if lower else kind)[data]
    begins = inside[:-1].copy()
    begins[1:] &= ~inside[:-2]
    edges = places[1:-1]
    edges = edges[edges < len(data)]
    begins[edges] = inside[edges]  # a word never crosses from one document into the next
    starts = np.flatnonzero(begins)
    finishes = inside[:-1] & ~inside[1:]
    last = edges[edges > 0] - 1
    finishes[last] = inside[last]
    ends = np.flatnonzero(finishes) + 1
    values = _BYTE_VALUES[_LOWER] if lower else _BYTE_VALUES
    return Words(_hash_ranges(data, starts, ends, values), starts, ends,
                 np.searchsorted(starts, places).astype(np.int64), places, data)


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, valid): a hash of the ``size`` words from every word on, and whether all of
    them lie in that word's document."""
    n = len(words.hashes)
    keys = np.zeros(n, np.uint64)
    for step in range(size):
        keys *= np.uint64(_BASE)
        keys[:max(n - step, 0)] += words.hashes[step:]
    ends = np.repeat(words.offsets[1:], words.counts())
    return mix(keys), np.arange(n) + size <= ends


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, offsets): each document's distinct windows of ``size`` words, sorted. A shorter
    document has its whole word sequence as its only shingle; one without words has none."""
    keys, valid = windows(words, size)
    documents = words.documents()
    counts = words.counts()
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        first = words.offsets[short]
        whole = np.zeros(len(short), np.uint64)
        for step in range(size - 1):
            more = step < counts[short]
            whole[more] = whole[more] * np.uint64(_BASE) + words.hashes[first[more] + step]
        keys[first] = mix(whole + counts[short].astype(np.uint64))
        valid[first] = True
    return distinct(keys[valid], np.searchsorted(documents[valid], np.arange(len(counts) + 1)))


def distinct(keys: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort each document's keys and drop the repeated ones."""
    keys = keys.copy()
    for low, high in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        keys[low:high].sort()
    fresh = np.ones(len(keys), bool)
    fresh[1:] = keys[1:] != keys[:-1]
    fresh[offsets[:-1][offsets[:-1] < len(keys)]] = True
    kept = np.zeros(len(keys) + 1, np.int64)
    np.cumsum(fresh, out=kept[1:])
    return keys[fresh], kept[offsets]


def _runs(values: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` values from every place on, made of the hashes of its halves. The last
    ``size - 1`` places have none."""
    if size == 1:
        return values
    half = size // 2
    part = _runs(values, half)
    keys = part * np.uint64(pow(_BASE, half, 1 << 64))
    keys[:-half] += part[half:]
    if size % 2:
        keys *= np.uint64(_BASE)
        keys[:-(size - 1)] += values[size - 1:]
    return keys


def character_shingles(texts: pa.Array | pa.ChunkedArray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, offsets): every run of ``size`` characters of each text, repeated ones included.
    A shorter text has itself as its only shingle; an empty or null one has none."""
    lines = [text or "" for text in texts.to_pylist()]
    # Padding lets the last text's runs reach past its end.
    points = np.frombuffer(("".join(lines) + "\0" * size).encode("utf-32-le", "surrogatepass"),
                           np.uint32).astype(np.uint64)
    counts = np.fromiter(map(len, lines), np.int64, len(lines))
    starts = np.cumsum(counts) - counts
    keys = _runs(points, size)
    short = np.flatnonzero((counts > 0) & (counts < size))
    for start, count in zip(starts[short].tolist(), counts[short].tolist()):
        alone = np.zeros(size, np.uint64)
        alone[:count] = points[start:start + count]
        keys[start] = _runs(alone, size)[0]
    made = np.where(counts < size, np.minimum(counts, 1), counts - size + 1)
    offsets = np.concatenate([[0], np.cumsum(made)])
    places = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], made)
    return mix(keys[places]), offsets
