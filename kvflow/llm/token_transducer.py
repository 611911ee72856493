"""Token counts from a byte-level BPE tokenizer compiled into a finite transducer.

The transducer reads a piece of text byte by byte. Each transition carries the
change in the number of tokens that the bytes read so far make up, so a count is
a sum along a path. States and transitions are compiled when first met.

Long texts are read in chunks. A chunk's map says what it adds for any state in
which the text before it ends; maps compose, so a scan over them gives the count.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import lru_cache, reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kvflow.llm.common import text_groups, unused_names
from kvflow.llm.segments import tokenizer_pieces

CHUNK_CHARS = 1_000_000
MOST_TRANSITIONS = 1_000_000  # compiled at a time; bounds the memory of a task


def byte_letters() -> dict[str, int]:
    """The letter by which byte-level vocabularies write each byte: printable
    Latin-1 characters stand for themselves, the others follow from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    moved = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(moved)}


class TokenTransducer:
    """Counts the tokens of single pieces (see `segments.tokenizer_pieces`).

    The tokens of a prefix end in exactly one token that agrees with the token
    before it. So a state holds, for each place where a longer token may have
    begun: how far that token's spelling has come, the token before the place,
    and how many tokens more than the whole prefix the text before it has.
    """

    def __init__(self, definition: dict):
        letters = byte_letters()
        vocabulary = definition["model"]["vocab"]
        special = {t["content"] for t in definition["added_tokens"]}
        self.special = sorted(special)
        self.tokens = {bytes(letters[c] for c in word): i for word, i in vocabulary.items() if word not in special}
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in definition["model"]["merges"]]
        self.ranks = {tuple(bytes(letters[c] for c in side) for side in pair): i for i, pair in enumerate(pairs)}
        self.children: list[dict[int, int]] = [{}]  # spellings of all tokens as a tree
        self.spelled: list[bytes | None] = [None]
        for token in self.tokens:
            node = 0
            for byte in token:
                if byte not in self.children[node]:
                    self.children[node][byte] = len(self.children)
                    self.children.append({})
                    self.spelled.append(None)
                node = self.children[node][byte]
            self.spelled[node] = token
        self.agree = lru_cache(maxsize=1_000_000)(self._agree)
        self._forget()

    def _forget(self) -> None:
        self.states = {((0, None, 0),): 0}
        self.places = [((0, None, 0),)]
        self.steps: dict[int, int] = {}  # state and byte -> next state and change, packed
        self.known: dict[tuple, tuple] = {}  # equal places of different states share memory

    def _agree(self, before: bytes, token: bytes) -> bool:
        """Whether merging leaves the border between these two tokens."""
        parts = [bytes([b]) for b in before + token]
        while len(parts) > 1:
            ranked = [self.ranks.get(pair, len(self.ranks)) for pair in zip(parts, parts[1:])]
            least = min(ranked)
            if least == len(self.ranks):
                break
            at = ranked.index(least)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts == [before, token]

    def _compile(self, state: int, byte: int) -> int:
        """The step from `state` by `byte`: the next state, and the tokens that it adds
        (they may be fewer) plus 512, in the lowest 10 bits."""
        last, change, going = None, 0, []
        for node, before, more in self.places[state]:
            node = self.children[node].get(byte)
            if node is None:
                continue
            token = self.spelled[node]
            if last is None and token is not None and (before is None or self.agree(before, token)):
                last, change = token, more + 1
            if self.children[node]:
                going.append((node, before, more))
        places = [(node, before, more - change) for node, before, more in going] + [(0, last, 0)]
        places = tuple(self.known.setdefault(place, place) for place in places)
        after = self.states.setdefault(places, len(self.places))
        if after == len(self.places):
            self.places.append(places)
        step = self.steps[state << 8 | byte] = after << 10 | change + 512
        return step

    def count(self, piece: str) -> int:
        if len(self.steps) > MOST_TRANSITIONS:
            self._forget()
        state = total = 0
        steps = self.steps
        for byte in piece.encode("utf-8", "surrogatepass"):
            step = steps.get(state << 8 | byte) or self._compile(state, byte)
            state = step >> 10
            total += (step & 1023) - 512
        return total

    def count_texts(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text; every distinct piece is read once."""
        pieces, index, owner = tokenizer_pieces(texts)
        counts = np.fromiter(map(self.count, pieces), dtype=np.int64, count=len(pieces))
        return np.bincount(owner, weights=counts[index], minlength=len(texts)).astype(np.int64)


@dataclass
class ChunkMap:
    """What a chunk of text adds to the count, whatever stands around it.

    Between `head` and `tail` the state is known, as tokens never cross the
    space before a word; `count` has the tokens there. A chunk without such a
    space is all `head`, and `tail` is None.
    """

    head: str
    count: int = 0
    tail: str | None = None


def _first_border(text: str) -> int:
    """The first place of a space with a non-space after it, or -1."""
    at = text.find(" ")
    while at >= 0 and (at + 1 == len(text) or text[at + 1].isspace()):
        at = text.find(" ", at + 1)
    return at


def _last_border(text: str) -> int:
    at = text.rfind(" ", 0, len(text) - 1)
    while at >= 0 and text[at + 1].isspace():
        at = text.rfind(" ", 0, at)
    return at


def chunk_map(transducer: TokenTransducer, chunk: str) -> ChunkMap:
    first, last = _first_border(chunk), _last_border(chunk)
    if first < 0:
        return ChunkMap(chunk)
    inner = int(transducer.count_texts([chunk[first:last]])[0]) if last > first else 0
    return ChunkMap(chunk[:first], inner, chunk[last:])


def compose(transducer: TokenTransducer, a: ChunkMap, b: ChunkMap) -> ChunkMap:
    """The map of two chunks in a row; associative."""
    if a.tail is None:
        joined = chunk_map(transducer, a.head + b.head)
        if joined.tail is None:
            return ChunkMap(joined.head, b.count, b.tail)
        if b.tail is None:
            return joined
        rest = int(transducer.count_texts([joined.tail])[0])
        return ChunkMap(joined.head, joined.count + rest + b.count, b.tail)
    joined = chunk_map(transducer, a.tail + b.head)
    if b.tail is None:
        if joined.tail is None:
            return ChunkMap(a.head, a.count, joined.head)
        before = int(transducer.count_texts([joined.head])[0]) if joined.head else 0
        return ChunkMap(a.head, a.count + before + joined.count, joined.tail)
    return ChunkMap(a.head, a.count + int(transducer.count_texts([a.tail + b.head])[0]) + b.count, b.tail)


def scan_count(transducer: TokenTransducer, text: str, chunk_chars: int = CHUNK_CHARS) -> int:
    """Tokens of one text of any length, by composing its chunks' maps in pairs."""
    maps = [chunk_map(transducer, text[i : i + chunk_chars]) for i in range(0, len(text), chunk_chars)]
    while len(maps) > 1:
        maps = [reduce(lambda a, b: compose(transducer, a, b), maps[i : i + 2]) for i in range(0, len(maps), 2)]
    if not maps:
        return 0
    return maps[0].count + int(transducer.count_texts([maps[0].head, maps[0].tail or ""]).sum())


@lru_cache(maxsize=2)
def compiled(definition: str) -> TokenTransducer:
    return TokenTransducer(json.loads(definition))


def count_batch(transducer: TokenTransducer, texts: list[str]) -> np.ndarray:
    """Tokens of each text. Special tokens written out in a text count as one each."""
    parts, owner = [], []
    counts = np.zeros(len(texts), dtype=np.int64)
    for i, text in enumerate(texts):
        rest = [text]
        for special in transducer.special:
            if special in text:
                rest = [part for own in rest for part in own.split(special)]
        counts[i] = len(rest) - 1
        for part in rest:
            if len(part) > CHUNK_CHARS:
                counts[i] += scan_count(transducer, part)
            else:
                parts.append(part)
                owner.append(i)
    for start, stop in text_groups(parts):
        np.add.at(counts, owner[start:stop], transducer.count_texts(parts[start:stop]))
    return counts


def token_counts(docs: DataFrame, tokenizer_file: str, text: str = "text", limit: int = 512) -> DataFrame:
    """Every row with `n_bytes` (UTF-8), `n_tokens` and `over_limit` (more than
    `limit` tokens) of its text; null counts as empty.

    `tokenizer_file` is a byte-level BPE definition in JSON on the driver. No
    begin or end tokens are added. Columns with the new names are replaced.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf("long")
    def tokens(texts):
        import pandas as pd

        return pd.Series(count_batch(compiled(shared.value), texts.tolist()))

    columns = [c for c in docs.columns if c.lower() not in ("n_bytes", "n_tokens", "over_limit")]
    (body, n) = unused_names(columns, "body", "n")
    rows = docs.select(*columns, F.coalesce(F.col(text), F.lit("")).alias(body))
    rows = rows.select(*columns, F.octet_length(body).cast("long").alias("n_bytes"), tokens(body).alias(n))
    return rows.select(*columns, "n_bytes", F.col(n).alias("n_tokens"), (F.col(n) > limit).alias("over_limit"))
