"""Cut many texts into words or tokenizer pieces at once, with numpy.

The texts of a batch are laid end to end as code points. Character classes
give the segment starts, and a polynomial hash over prefix sums names each
segment, so that work on segments can be done once per distinct one.
"""

from __future__ import annotations

from functools import cache

import numpy as np

WINDOW_BYTES = 500_000  # hashed at once; small enough for the processor's cache
OTHER, LETTER, NUMBER, SPACE, BREAK = range(5)

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


@cache
def char_classes() -> np.ndarray:
    """The class of each Unicode code point: letter, number, white space or other."""
    import regex

    table = np.zeros(0x110000, dtype=np.uint8)
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for pattern, kind in ((r"\p{L}+", LETTER), (r"\p{N}+", NUMBER), (r"\s+", SPACE)):
        for found in regex.finditer(pattern, every):
            start, stop = ord(found[0][0]), ord(found[0][-1]) + 1
            table[start:stop] = kind
    table[0xD800:0xE000] = OTHER
    return table


_POWERS = np.ones((2, 1), dtype=np.uint64)


def powers(n: int) -> np.ndarray:
    """The first `n` powers of the hash base modulo 2^64, and those of its inverse."""
    global _POWERS
    if _POWERS.shape[1] < n:
        steps = np.repeat(np.array([[_BASE], [_BASE_INVERSE]], dtype=np.uint64), 1 << (n - 1).bit_length(), axis=1)
        steps[:, 0] = 1
        _POWERS = np.multiply.accumulate(steps, axis=1)
    return _POWERS[:, :n]


def mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit integers."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def span_hashes(values: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A 64-bit hash of values[start:stop] for each span."""
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    up, down = powers(len(values) + 1)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(0x1F123BB5)) * up[:-1], out=sums[1:])
    return mix((sums[stops] - sums[starts]) * down[starts])


def lay_out(texts: list[str]) -> tuple[str, np.ndarray, np.ndarray]:
    """The texts joined by a line feed, their code points, and the position of
    the line feed after each text."""
    joined = "\n".join(texts) + "\n"
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    ends = np.cumsum(np.fromiter((len(t) + 1 for t in texts), dtype=np.int64, count=len(texts))) - 1
    return joined, points, ends


def letter_words(texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct words (runs of letters), the index among them of each word of
    the texts in order, and the text that each word is in."""
    joined, points, ends = lay_out(texts)
    letter = np.zeros(len(points) + 1, dtype=np.int8)
    letter[1:] = char_classes()[points] == LETTER
    edges = np.diff(letter)
    starts, stops = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    return _distinct(joined, points, ends, starts, stops)


def tokenizer_pieces(texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct pieces into which byte-level BPE tokenizers split text before
    merging, with the indexes as for `letter_words`.

    The pieces are those of the pattern
    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+
    """
    joined, points, ends = lay_out(texts)
    kinds = char_classes()[points]
    kinds[ends] = BREAK
    before = np.empty_like(kinds)
    before[0], before[1:] = BREAK, kinds[:-1]
    after = np.empty_like(kinds)
    after[-1], after[:-1] = BREAK, kinds[1:]
    space = kinds == SPACE
    # White space right before a word is split from the run before it; a plain
    # space joins the word.
    leads = space & (after != SPACE) & (after != BREAK)
    joins = np.zeros(len(points), dtype=bool)
    joins[1:] = (leads & (points == 32))[:-1]
    start = ((kinds != before) | leads) & ~joins
    start[ends] = True
    _contractions(points, start)
    starts = np.flatnonzero(start)
    stops = np.append(starts[1:], len(points))
    inside = kinds[starts] != BREAK
    return _distinct(joined, points, ends, starts[inside], stops[inside])


def _contractions(points: np.ndarray, start: np.ndarray) -> None:
    """Mark 's, 't, 'm, 'd, 're, 've and 'll as pieces where an apostrophe starts one."""
    at = np.flatnonzero((points == ord("'")) & start)
    at = at[at + 1 < len(points)]
    first = points[at + 1]
    one = at[np.isin(first, [ord(c) for c in "stmd"])]
    start[one + 1] = False
    start[one + 2] = True
    rest = at[at + 2 < len(points)]
    pair = points[rest + 1].astype(np.uint64) << np.uint64(32) | points[rest + 2].astype(np.uint64)
    two = rest[np.isin(pair, np.array([ord(a) << 32 | ord(b) for a, b in ("re", "ve", "ll")], dtype=np.uint64))]
    start[two + 1] = False
    start[two + 3] = True


def _distinct(joined, points, ends, starts, stops):
    names = span_hashes(points, starts, stops)
    _, first, index = np.unique(names, return_index=True, return_inverse=True)
    distinct = [joined[a:b] for a, b in zip(starts[first].tolist(), stops[first].tolist())]
    return distinct, index.astype(np.int64), np.searchsorted(ends, starts)


def byte_words(texts: list[str], is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the texts' words in order, and where each text's words start.

    Words are runs of UTF-8 bytes for which the 256-entry table `is_word` is
    true; A-Z count as a-z. The line feed must not be a word byte.
    """
    parts, counts = [], []
    for start, stop, data, ends in _byte_batches(texts):
        data = _LOWER[data]
        inside = np.zeros(len(data) + 1, dtype=np.int8)
        inside[1:] = is_word[data]
        edges = np.diff(inside)
        starts, stops = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        parts.append(span_hashes(data, starts, stops))
        upto = np.searchsorted(starts, ends)
        counts.append(np.diff(upto, prepend=0))
    counts = np.concatenate(counts) if counts else np.zeros(0, dtype=np.int64)
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)
    return (np.concatenate(parts) if parts else np.zeros(0, dtype=np.uint64)), offsets


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _byte_batches(texts: list[str]):
    from kvflow.llm.common import text_groups

    for start, stop in text_groups(texts, WINDOW_BYTES):
        encoded = [t.encode("utf-8", "surrogatepass") for t in texts[start:stop]]
        ends = np.cumsum(np.fromiter((len(b) + 1 for b in encoded), dtype=np.int64, count=len(encoded)))
        yield start, stop, np.frombuffer(b"\n".join(encoded) + b"\n", dtype=np.uint8), ends
