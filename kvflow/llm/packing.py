"""Vector best-fit packing of tokenized documents into training sequences.

Sequences have several capacities: tokens, pieces, and attention cost (the sum
of squared piece lengths). Pieces are placed from the longest to the shortest,
each into the open sequence that is left with the smallest weighted norm of its
residual capacities, among those where every capacity still holds.
"""

from __future__ import annotations

import json
import zlib
from bisect import bisect_left, insort
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kvflow.llm.common import stored, text_groups
from kvflow.llm.segments import tokenizer_pieces
from kvflow.llm.token_transducer import byte_letters

SEQUENCE_TOKENS = 2048
GROUP_PIECES = 100_000  # packed in one task; each task leaves one sequence part-filled at most
END_ID = 0

PIECE_SCHEMA = "key long, piece int, start long, length long, ids_crc32 long"


class TextEncoder:
    """Token ids of many texts at once, from a byte-level BPE definition in JSON.

    Distinct pieces of the batch are encoded once. Special tokens that are
    written out in a text become their id.
    """

    def __init__(self, definition: str):
        import tiktoken

        parsed, letters = json.loads(definition), byte_letters()
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        ranks = {
            bytes(letters[c] for c in word): i for word, i in parsed["model"]["vocab"].items() if word not in self.special
        }
        # Ids rise in merge order, so they serve as merge ranks. Pieces are cut before.
        self.encoding = tiktoken.Encoding("pieces", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        parts, plan = [], []  # plan: per text, part numbers and negative special ids
        for text in texts:
            rest: list = [text]
            for word, number in self.special.items():
                if word in text:
                    rest = [x for own in rest for x in (_between(own.split(word), ~number) if isinstance(own, str) else [own])]
            plan.append([x if isinstance(x, int) else len(parts) + sum(isinstance(y, str) for y in rest[:i]) for i, x in enumerate(rest)])
            parts += [x for x in rest if isinstance(x, str)]
        ids = self._plain(parts)
        return [
            ids[own[0]] if len(own) == 1 else np.concatenate([ids[x] if x >= 0 else np.array([~x], dtype=np.uint32) for x in own])
            for own in plan
        ]

    def _plain(self, parts: list[str]) -> list[np.ndarray]:
        pieces, index, owner = tokenizer_pieces(parts)
        encoded = [self.encoding.encode_ordinary(piece) for piece in pieces]
        sizes = np.fromiter(map(len, encoded), dtype=np.int64, count=len(encoded))
        flat = np.fromiter((i for own in encoded for i in own), dtype=np.uint32, count=int(sizes.sum()))
        starts = np.cumsum(sizes) - sizes
        lengths = sizes[index]
        ends = np.cumsum(lengths)
        ids = flat[np.arange(int(lengths.sum())) + np.repeat(starts[index] - (ends - lengths), lengths)]
        upto = np.append(0, ends)[np.searchsorted(owner, np.arange(len(parts) + 1))]
        return [ids[a:b] for a, b in zip(upto, upto[1:])]


def _between(items: list[str], separator: int) -> list:
    return [x for item in items for x in (separator, item)][1:]


@lru_cache(maxsize=2)
def encoder(definition: str) -> TextEncoder:
    return TextEncoder(definition)


def cut_pieces(docs: DataFrame, tokenizer_file: str, key: str, text: str, most: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of at most `most` tokens of each document: `key, piece, start, length, ids_crc32`.

    A document is its text's ids and then END_ID; null counts as empty. One that
    is too long is cut into full pieces, the first of which may be shorter.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def cut(batches):
        import pyarrow as pa

        for batch in batches:
            keys, texts = batch.column(0), [t or "" for t in batch.column(1).to_pylist()]
            for first, last in text_groups(texts):
                rows = []
                for row, ids in enumerate(encoder(shared.value).encode(texts[first:last]), first):
                    data = np.append(ids, np.uint32(END_ID)).astype("<u4").tobytes()
                    n = len(data) // 4
                    borders = [0, *range(n % most or most, n + 1, most)]
                    for piece, (a, b) in enumerate(zip(borders, borders[1:])) if n > most else [(0, (0, n))]:
                        rows.append((row, piece, a, b - a, zlib.crc32(data[4 * a : 4 * b])))
                row, *columns = zip(*rows)
                kinds = (pa.int32(), pa.int64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [keys.take(pa.array(row)), *(pa.array(c, t) for c, t in zip(columns, kinds))],
                    ["key", "piece", "start", "length", "ids_crc32"],
                )

    return docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).mapInArrow(cut, PIECE_SCHEMA)


def best_fit(
    lengths: np.ndarray,
    tokens: int,
    most_pieces: int | None = None,
    most_cost: int | None = None,
    weights: tuple[float, float, float] | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """The sequence of each piece, and its offset there in tokens.

    `weights` rate the residual tokens, pieces and attention cost, each as a
    share of its capacity; by default, pieces and cost decide between sequences
    with equal tokens left. Lengths must be 1 to `tokens`.
    """
    most_pieces = most_pieces or tokens
    most_cost = most_cost or tokens * tokens
    # By default less than one token's difference, so that the others only break ties.
    w_tokens, w_pieces, w_cost = weights or (1.0, 0.25 / tokens**2, 0.25 / tokens**2)
    # Open sequences by tokens left and pieces left: (cost left, sequence) in order.
    levels: list[dict[int, list[tuple[int, int]]]] = [{} for _ in range(tokens + 1)]
    filled = 0  # bit r is set if levels[r] has any
    opened = 0
    sequence, offset = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        cost = n * n
        best, best_norm = None, float("inf")
        rest = filled >> n
        level = n
        while rest:
            skip = (rest & -rest).bit_length() - 1
            level += skip
            least = w_tokens * ((level - n) / tokens) ** 2  # of any sequence from this level on
            if least >= best_norm:
                break
            for pieces, alike in levels[level].items():
                at = bisect_left(alike, (cost,))  # the least cost left that holds the piece
                if at == len(alike):
                    continue
                norm = least + w_pieces * ((pieces - 1) / most_pieces) ** 2 + w_cost * ((alike[at][0] - cost) / most_cost) ** 2
                if norm < best_norm:
                    best, best_norm = (level, pieces, at), norm
            rest >>= skip + 1
            level += 1
        if best is None:
            own, left, pieces, cost_left = opened, tokens, most_pieces, most_cost
            opened += 1
        else:
            left, pieces, at = best
            cost_left, own = levels[left][pieces].pop(at)
            if not levels[left][pieces]:
                del levels[left][pieces]
            if not levels[left]:
                filled &= ~(1 << left)
        sequence[i], offset[i] = own, tokens - left
        left, pieces, cost_left = left - n, pieces - 1, cost_left - cost
        if left and pieces:
            insort(levels[left].setdefault(pieces, []), (cost_left, own))
            filled |= 1 << left
    return sequence, offset


def pack(
    pieces: DataFrame,
    tokens: int = SEQUENCE_TOKENS,
    most_pieces: int | None = None,
    most_cost: int | None = None,
    weights: tuple[float, float, float] | None = None,
    group_pieces: int = GROUP_PIECES,
) -> DataFrame:
    """`pieces` (with a `length` column) plus `sequence_id` and `offset`.

    A piece that fills a sequence has it alone. The others are dealt at random
    to tasks of about `group_pieces`, each packed by `best_fit`. A piece whose
    cost alone is over `most_cost` is an error.
    """
    if most_cost is not None and most_cost < tokens * tokens and not pieces.where(F.col("length") ** 2 > most_cost).isEmpty():
        raise ValueError("a piece exceeds the attention cost of a sequence")

    def fit(table):
        import pyarrow as pa

        sequence, offset = best_fit(table.column("length").to_numpy(), tokens, most_pieces, most_cost, weights)
        group = table.column("group")[0].as_py()
        out = table.drop_columns(["group"])
        out = out.append_column("sequence_id", pa.array((group << 32) + sequence))
        return out.append_column("offset", pa.array(offset))

    groups = 1 + pieces.where(F.col("length") < tokens).count() // group_pieces
    full = pieces.where(F.col("length") == tokens)
    # Negative numbers keep these apart from the packed groups' sequences.
    full = full.select("*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    # By the row's number, as many rows may be equal.
    dealt = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)).cast("long")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    packed = pieces.where(F.col("length") < tokens).withColumn("group", dealt).groupBy("group")
    return packed.applyInArrow(fit, f"{schema}, sequence_id long, offset long").union(full)


def pack_documents(docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text", tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Where every piece of every document goes: the columns of `cut_pieces`,
    with `key` under its own name, and those of `pack`."""
    pieces = stored(cut_pieces(docs, tokenizer_file, key, text, tokens), "pieces")
    return pack(pieces, tokens).withColumnRenamed("key", key)
