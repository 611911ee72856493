"""Language identification by interpolated Kneser-Ney character models.

Each language has a character n-gram model of its words. A document's language
is that whose model needs the fewest bits a character; texts that every model
finds unlikely, by a limit learned from the training texts, are rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kvflow.llm.common import cut_text, stored, text_groups, unused_names
from kvflow.llm.segments import letter_words, mix

ORDER = 4
DISCOUNT = 0.75
TRAINING_CHARS = 4_000_000  # per language; bounds the model and what the driver holds
REJECT_AT = 0.75  # where the limit lies between known text (0) and random letters (1)
SHARPNESS = 20  # characters of evidence that the score counts
WORD_CHARS = 100_000  # of words scored together; bounds a task's memory. A run of twice as many letters is cut
ALPHABET = 1 << 12  # the uniform base of the interpolation
PREDICTED = ("lang_pred", "score", "bits_per_char", "rejected")
UNKNOWN = "und"

_STEP = np.uint64(0xD6E8FEB86659FD93)


@dataclass
class LanguageModels:
    """Models of all languages side by side.

    `grams` and `contexts` are sorted arrays of n-gram hashes; row i of
    `gains` has each language's discounted share of gram i within its context,
    row i of `backoff` the weight that context i leaves to the next shorter one.
    """

    languages: list[str]
    grams: np.ndarray
    gains: np.ndarray
    contexts: np.ndarray
    backoff: np.ndarray
    limit: float = float("inf")

    def word_bits(self, words: list[str]) -> np.ndarray:
        """Bits that each language needs for each word, its end included."""
        parts = [self._word_bits(words[start:stop]) for start, stop in text_groups(words, WORD_CHARS)]
        return np.concatenate(parts) if parts else np.zeros((0, len(self.languages)))

    def _word_bits(self, words: list[str]) -> np.ndarray:
        hashes, owner = _hashes(words, ORDER)
        p = np.full((len(owner), len(self.languages)), 1 / ALPHABET)
        for n in range(1, ORDER + 1):
            gain = _rows(self.grams, self.gains, hashes[n][0], 0.0)
            rest = _rows(self.contexts, self.backoff, hashes[n][1], 1.0)
            p = gain + rest * p
        ends = np.flatnonzero(np.diff(owner, append=-1))
        sums = np.cumsum(-np.log2(p), axis=0)[ends]
        return np.diff(sums, axis=0, prepend=np.zeros((1, len(self.languages))))


def _rows(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, missing: float) -> np.ndarray:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where((keys[at] == wanted)[:, None], values[at], missing)


def _hashes(words: list[str], order: int) -> tuple[dict[int, tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """For n = 1..order, hashes of the n-gram that ends at each character and of its
    context; and each character's word. Words end in a space and start after
    order - 1 spaces."""
    pad = " " * (order - 1)
    points = np.frombuffer((pad + (" " + pad).join(words) + " ").encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
    lengths = np.fromiter((len(w) + 1 for w in words), dtype=np.int64, count=len(words))
    owner = np.repeat(np.arange(len(words)), lengths)
    # Positions of each word's own characters and end, past all padding so far.
    at = np.arange(len(owner)) + (owner + 1) * (order - 1)
    out = {}
    context = np.full(len(at), np.uint64(1))
    for n in range(1, order + 1):
        salt = np.uint64(n)
        out[n] = (mix(context * _STEP + points[at] + (salt << np.uint64(40))), mix(context + (salt << np.uint64(50))))
        if n < order:
            context = mix(context * _STEP + points[at - n] + np.uint64(7))
    return out, owner


def fit_counts(languages: list[str], words: dict[str, dict[str, int]]) -> LanguageModels:
    """Models from each language's word counts, by interpolated Kneser-Ney: the
    longest n-grams count occurrences, shorter ones the distinct characters
    before them."""
    parts_g, parts_c = [], []
    for column, language in enumerate(languages):
        own = words[language]
        hashes, owner = _hashes(list(own), ORDER)
        weight = np.fromiter(own.values(), dtype=np.float64, count=len(own))[owner]
        for n in range(ORDER, 0, -1):
            gram, context = hashes[n]
            if n < ORDER:  # one for each distinct longer n-gram that ends in this one
                _, first = np.unique(hashes[n + 1][0], return_index=True)
                gram, context, weight = gram[first], context[first], np.ones(len(first))
            keys, first, index = np.unique(gram, return_index=True, return_inverse=True)
            counts = np.bincount(index, weights=weight)
            own_context = context[first]
            contexts, at = np.unique(own_context, return_inverse=True)
            totals = np.bincount(at, weights=counts)
            kinds = np.bincount(at)
            parts_g.append((keys, (counts - DISCOUNT).clip(0) / totals[at], column))
            parts_c.append((contexts, DISCOUNT * kinds / totals, column))
    grams_, gains = _side_by_side(parts_g, len(languages), 0.0)
    contexts_, backoff = _side_by_side(parts_c, len(languages), 1.0)
    return LanguageModels(languages, grams_, gains, contexts_, backoff)


def _side_by_side(parts, width: int, missing: float) -> tuple[np.ndarray, np.ndarray]:
    keys = np.unique(np.concatenate([p[0] for p in parts]))
    table = np.full((len(keys), width), missing)
    for own, values, column in parts:
        table[np.searchsorted(keys, own), column] = values
    return keys, table


def score_texts(models: LanguageModels, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Bits a character of each text in each language, and its letters and word ends."""
    bits = np.zeros((len(texts), len(models.languages)))
    chars = np.zeros(len(texts))
    parts, owners = [], []
    for i, text in enumerate(texts):
        for part in cut_text((text or "").lower(), WORD_CHARS, 2 * WORD_CHARS):
            parts.append(part)
            owners.append(i)
    owners = np.array(owners, dtype=np.int64)
    for start, stop in text_groups(parts):
        distinct, index, inside = letter_words(parts[start:stop])
        if not distinct:
            continue
        word_bits = models.word_bits(distinct)
        lengths = np.fromiter((len(w) + 1 for w in distinct), dtype=np.float64, count=len(distinct))
        text_of = owners[start:stop][inside]
        chars += np.bincount(text_of, weights=lengths[index], minlength=len(texts))
        for k in range(bits.shape[1]):
            bits[:, k] += np.bincount(text_of, weights=word_bits[index, k], minlength=len(texts))
    return bits / np.maximum(chars, 1)[:, None], chars


def train(labelled: DataFrame, text: str, lang: str, max_chars: int = TRAINING_CHARS) -> LanguageModels | None:
    """Models of the languages of `labelled`, or None without any usable row.

    Fits on a sample for each language: the texts with the smallest hashes, until
    they have `max_chars` characters or a little more, so that no language is left
    without any. Rows without text or language don't count. The
    rejection limit lies between the bits a character that 99 percent of the
    sample's texts stay under and those of random letters, at REJECT_AT.
    """
    rows = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text")).where("lang IS NOT NULL AND text RLIKE '\\\\p{L}'")
    # Steps of a hash between 0 and 1, each a tenth wider than the one before; some 500 at most.
    spare = (F.xxhash64("text", F.lit("sample")) / float(1 << 63) + 1) / 2
    step = F.floor(8 * F.log2(F.greatest(spare, F.lit(2.0**-64)))).cast("int")
    sizes = rows.groupBy("lang", step.alias("step")).agg(F.sum(F.length("text")).alias("n")).collect()
    if not sizes:
        return None
    last, taken = {}, {}
    for r in sorted(sizes, key=lambda r: r["step"]):
        if taken.get(r["lang"], 0) < max_chars:
            last[r["lang"]] = r["step"]
            taken[r["lang"]] = taken.get(r["lang"], 0) + r["n"]
    upto = F.create_map(*[F.lit(x) for item in last.items() for x in item])
    sample = stored(rows.where(step <= upto[F.col("lang")]), "language-sample")
    words = sample.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), F.lit(1))).alias("word"))
    counts = words.groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n")).toPandas()  # bounded by max_chars
    languages = sorted(counts["lang"].unique())
    own = {k: dict(zip(g["word"], g["n"])) for k, g in counts.groupby("lang")}
    models = fit_counts(languages, own)
    shared = labelled.sparkSession.sparkContext.broadcast(models)

    def own_bits(batches):
        import pyarrow as pa

        for batch in batches:
            bits, chars = score_texts(shared.value, batch.column(1).to_pylist())
            column = [shared.value.languages.index(x) for x in batch.column(0).to_pylist()]
            own = bits[np.arange(len(column)), column]
            yield pa.RecordBatch.from_arrays([pa.array(own)], ["bits"])

    known = sample.where(F.col("lang").isin(languages)).mapInArrow(own_bits, "bits double")
    usual = known.agg(F.percentile_approx("bits", 0.99, 10000)).first()[0]
    models.limit = usual + REJECT_AT * max(0.0, _random_bits(models, counts["word"]) - usual)
    return models


def _random_bits(models: LanguageModels, words) -> float:
    """Bits a character of words of random letters in the language that suits them best."""
    letters = sorted(set("".join(words)))
    picked = np.random.default_rng(0).choice(letters, size=(2000, 8))
    bits, _ = score_texts(models, [" ".join("".join(w) for w in picked)])
    return float(bits.min())


def identify(docs: DataFrame, models: LanguageModels | None, text: str = "text") -> DataFrame:
    """Every document row with the columns PREDICTED.

    `lang_pred` is the language with the fewest bits a character (ties: the
    first by name), `score` its share of the likelihood between 0 and 1 by the
    bits a character, `bits_per_char` those bits, and `rejected` tells that they
    exceed the models' limit. A text that is null or has no letter gets `und`,
    score 0, null bits and is rejected, as does every text without a model.
    Columns of docs with such names are replaced.
    """
    columns = [c for c in docs.columns if c.lower() not in PREDICTED]
    (found,) = unused_names(columns, "found")
    if models is None:
        found_value: Column = F.struct(
            F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(None).cast("double").alias("bits_per_char"), F.lit(True).alias("rejected")
        )
        return docs.select(*columns, found_value.alias(found)).select(*columns, f"{found}.*")
    shared = docs.sparkSession.sparkContext.broadcast(models)

    @F.pandas_udf("lang_pred string, score double, bits_per_char double, rejected boolean")
    def predict(texts):
        import pandas as pd

        m = shared.value
        bits, chars = score_texts(m, texts.tolist())
        best = bits.argmin(axis=1)
        least = bits[np.arange(len(bits)), best]
        some = chars > 0
        score = 1 / np.exp2(-(bits - least[:, None]) * SHARPNESS).sum(axis=1)
        return pd.DataFrame(
            {
                "lang_pred": np.where(some, np.array(m.languages, dtype=object)[best], UNKNOWN),
                "score": np.where(some, score, 0.0),
                "bits_per_char": pd.Series(least).where(some),
                "rejected": ~some | (least > m.limit),
            }
        )

    return docs.select(*columns, predict(F.col(text)).alias(found)).select(*columns, f"{found}.*")
