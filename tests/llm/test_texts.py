"""Segmentation, token counts and packing against the tokenizer library."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from kvflow.llm import packing, token_transducer
from kvflow.llm.common import cut_text
from tests.llm.brute import documents

PARTS = [*"ab stmdrevl'' \n\t.,12é𝒳中", "<|endoftext|>", " the", " nation", "ization", "    ", "'ll", "　"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def tokenizer(path):
    return Tokenizer.from_file(path)


def made_up_texts(n=1500):
    rng = random.Random(5)
    return ["".join(rng.choices(PARTS, k=rng.randint(0, 40))) for _ in range(n)]


def test_counts_and_ids_equal_the_library(path, tokenizer):
    texts = made_up_texts()
    want = [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    assert token_transducer.count_batch(token_transducer.compiled(definition), texts).tolist() == [len(w) for w in want]
    assert [ids.tolist() for ids in packing.encoder(definition).encode(texts)] == want


@pytest.mark.parametrize("chunk", [1, 3, 8, 1000])
def test_chunk_maps_compose_to_the_whole_count(path, tokenizer, chunk):
    with open(path, encoding="utf-8") as file:
        transducer = token_transducer.compiled(file.read())
    for text in made_up_texts(150):
        text = text.replace("<|endoftext|>", "")
        want = len(tokenizer.encode(text, add_special_tokens=False).ids)
        assert token_transducer.scan_count(transducer, text, chunk) == want


def test_cut_text_joins_again():
    for text in made_up_texts(200):
        assert "".join(cut_text(text, 5)) == text


def test_token_counts_of_a_table(spark, path, tokenizer):
    rows = documents()
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, n string")
    found = {r["doc_id"]: r for r in token_transducer.token_counts(docs, path, limit=20).collect()}
    for i, text in rows:
        n = len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        r = found[i]
        assert (r["n_bytes"], r["n_tokens"], r["over_limit"], r["n"]) == (len((text or "").encode()), n, n > 20, "x")


def test_packing_places_every_token_once(spark, path, tokenizer):
    rows = documents()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    placed = packing.pack_documents(docs, path, tokens=64).toPandas()
    for _, own in placed.groupby("sequence_id"):
        own = own.sort_values("offset")
        assert own.offset.tolist() == [0, *np.cumsum(own.length)[:-1]] and own.length.sum() <= 64
    for i, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        own = placed[placed.doc_id == i].sort_values("piece")
        assert own.piece.tolist() == list(range(len(own))) and own.length.sum() == len(ids)
        assert len(ids) <= 64 or set(own.length[1:]) <= {64}
        for r in own.itertuples():
            assert r.ids_crc32 == zlib.crc32(np.array(ids[r.start : r.start + r.length], "<u4").tobytes())
    # No packing needs fewer: pieces over half a sequence never share one.
    fewest = max(placed.length.sum() / 64, (placed.length > 32).sum())
    assert placed.sequence_id.nunique() <= 1.02 * fewest + 1
    assert packing.pack_documents(docs.limit(0), path).count() == 0


def test_best_fit_holds_every_capacity():
    lengths = np.random.default_rng(2).integers(1, 100, 2000)
    sequence, offset = packing.best_fit(lengths, 100, most_pieces=3, most_cost=5000 * 2, weights=(1, 0.2, 0.2))
    assert np.bincount(sequence, weights=lengths).max() <= 100
    assert np.bincount(sequence).max() <= 3
    assert np.bincount(sequence, weights=lengths**2).max() <= 10000
    assert len(set(zip(sequence, offset))) == len(lengths)


def test_best_fit_breaks_ties_by_pieces_and_cost():
    # The last piece meets two sequences with 20 tokens left; the first has less attention cost left.
    assert packing.best_fit(np.array([80, 45, 35, 10]), 100)[0].tolist() == [0, 1, 1, 0]
    lengths = np.random.default_rng(3).integers(1, 100, 5000)
    by_tokens = packing.best_fit(lengths, 100, weights=(1, 0, 0))[0]
    assert packing.best_fit(lengths, 100)[0].max() == by_tokens.max()
