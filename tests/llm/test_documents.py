"""Operators on documents against plain Python, odd rows included."""

import hashlib
import re
from collections import Counter

import pytest

from kvflow.llm import circulant_minhash, language_id, line_dedup, sharding, winnowing
from tests.llm.brute import components, documents, lower, shingles

SCHEMA = "doc_id long, text string"


@pytest.mark.parametrize("words", [2, 5])
def test_near_duplicates_equal_brute_force(spark, words):
    rows = documents()
    found = circulant_minhash.near_duplicates(spark.createDataFrame(rows, SCHEMA), words=words).collect()
    sets = {i: shingles(t, words) for i, t in rows}
    root = components(sets, lambda a, b: 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0)
    want = {(i, len(s), root[i], root[i] == i) for i, s in sets.items()}
    assert {tuple(r) for r in found} == want and len(found) == len(rows)


def test_near_duplicates_compares_across_blocks(spark, monkeypatch):
    """A group larger than a block is cut, and its links still come together."""
    monkeypatch.setattr(circulant_minhash, "BLOCK_DOCS", 4)
    base = [f"w{i}" for i in range(60)]
    rows = [(i, " ".join([*base[:i], "x", *base[i + 1 :]])) for i in range(20)]
    found = circulant_minhash.near_duplicates(spark.createDataFrame(rows, SCHEMA), words=2).collect()
    assert {r["component_id"] for r in found} == {0} and sum(r["kept"] for r in found) == 1


def test_near_duplicates_without_keys_or_rows(spark):
    docs = spark.createDataFrame([(None, "a b c"), (2, "a b c"), (2, "a b c"), (3, "a b c")], SCHEMA)
    found = Counter(tuple(r) for r in circulant_minhash.near_duplicates(docs, words=2).collect())
    assert found == {(None, 2, None, True): 1, (2, 2, 2, True): 2, (3, 2, 2, False): 1}
    assert circulant_minhash.near_duplicates(docs.limit(0)).count() == 0


def test_contamination_equals_brute_force(spark):
    rows = documents()
    long = next(t for _, t in rows if t and len(t) > 5000).split()
    # Made-up items: a shared passage, a short item, one that is absent, one without words, a null.
    items = [(1, " ".join(long[40:70]).upper()), (10, "zz"), (2, "qq " * 20), (3, "?!"), (4, None), (None, "ma")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = spark.createDataFrame([(i, t, i) for i, t in rows], SCHEMA + ", key long")
    found = {r["doc_id"]: r for r in winnowing.contamination(docs, benchmark).collect()}

    def split(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    windows = []
    for name, text in items:
        words = split(text) if name is not None else []
        n = min(13, len(words))
        windows += [(str(name), words[j : j + n]) for j in range(len(words) - n + 1 if n else 0)]
    for i, text in rows:
        words, hit, names = split(text), set(), set()
        for name, window in windows:
            for j in range(len(words) - len(window) + 1):
                if words[j : j + len(window)] == window:
                    hit.update(range(j, j + len(window)))
                    names.add(name)
        r = found[i]
        assert (r["key"], r["n_words"], r["n_hit"], r["n_items"]) == (i, len(words), len(hit), len(names))
        assert r["items_sha256"] == hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()
        assert r["contaminated"] == (bool(hit) and 20 * len(hit) >= len(words))
    assert winnowing.contamination(docs, benchmark.limit(0)).where("n_hit > 0").count() == 0


def test_counted_words_are_the_compared_ones(spark):
    chars = [chr(i) for i in (*range(0x300), 0x2028, 0x3042, 0xD7FF, 0xE000, 0xFFFF, 0x10000, 0x1F600, 0x10FFFF)]
    texts = [*(f" {c}-{c}{c} " for c in chars), " ".join(chars), "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), SCHEMA)
    found = winnowing.contamination(docs, spark.createDataFrame([], "item_id long, text string")).collect()
    assert {r["doc_id"]: r["n_words"] for r in found} == {i: len(winnowing.words_of([t])[0]) for i, t in enumerate(texts)}


def test_boilerplate_lines_go(spark):
    # Made-up pages: host a repeats a footer; one article was copied many times; null host and text.
    pages = [("a", f"unique {i}\n footer \n\nend {i}", i) for i in range(10)] + [("a", "copied\narticle", 0)] * 30
    pages += [("b", "footer\nb", 1), (None, "footer", 2), ("a", None, 3), ("a", "", 4)]
    docs = spark.createDataFrame(pages, "source string, text string, n_lines int")
    found = Counter(tuple(r) for r in line_dedup.drop_boilerplate(docs, max_ratio=0.5, min_pages=5).collect())
    want = Counter({("a", f"unique {i}\n\nend {i}", 3, 1): 1 for i in range(10)})
    want[("a", "copied\narticle", 2, 0)] = 30
    want.update([("b", "footer\nb", 2, 0), (None, "footer", 1, 0), ("a", None, 0, 0), ("a", "", 0, 0)])
    assert found == want


def test_shards_are_even_and_keep_copies_together(spark):
    rows = [(i, f"text {i % 40}" if i < 200 else f"own {i}") for i in range(403)] + [(None, None), (7, "text 7")]
    placed = sharding.balanced_shards(spark.createDataFrame(rows, SCHEMA), "doc_id", "text", shards=8).toPandas()
    sizes = placed.groupby("shard").slot.agg(["count", "min", "max", "nunique"])
    assert len(placed) == len(rows) and len(sizes) == 8 and sizes["count"].max() - sizes["count"].min() <= 1
    assert (sizes["min"] == 0).all() and (sizes["max"] + 1 == sizes["nunique"]).all() and (sizes["nunique"] == sizes["count"]).all()
    assert placed.groupby("text_crc32").shard.nunique().max() == 1
    empty = spark.createDataFrame([], SCHEMA)
    assert sharding.balanced_shards(empty, "doc_id", "text").count() == 0


def test_one_text_beyond_a_shard_is_split_evenly(spark):
    rows = [(i, "same" if i % 3 else f"own {i}") for i in range(300)]
    placed = sharding.balanced_shards(spark.createDataFrame(rows, SCHEMA), "doc_id", "text", shards=4).toPandas()
    assert placed.groupby("shard").size().tolist() == [75] * 4


def test_pairs_stay_together_beside_one_text_on_a_third_of_the_rows(spark):
    texts = ["same"] * 4000 + [f"pair {i // 2}" for i in range(7800)] + [f"own {i}" for i in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), SCHEMA)
    placed = sharding.balanced_shards(docs, "doc_id", "text").toPandas()
    assert placed.groupby("shard").size().tolist() == [750] * 16
    shards = placed.assign(text=placed.key.map(dict(enumerate(texts)))).groupby("text").shard.nunique()
    assert shards.pop("same") <= 7 and shards.max() == 1


def test_language_of_held_out_texts(spark):
    # Made-up languages with their own syllables.
    import random

    rng = random.Random(4)
    syllables = {"aa": ["ka", "lo", "mi"], "bb": ["sch", "ung", "ein"]}
    rows = []
    for i in range(80):
        lang = "aa" if i % 2 else "bb"
        rows.append((i, " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(30)), lang))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    models = language_id.train(docs.where("doc_id < 50"), "text", "lang")
    found = language_id.identify(docs.where("doc_id >= 50"), models).collect()
    assert all(r["lang"] == r["lang_pred"] and not r["rejected"] and 0.5 < r["score"] <= 1 for r in found)
    odd = spark.createDataFrame([(None, None), (1, ""), (2, "12 34 !"), (3, "xqz wvj qqq zzx vvw")], SCHEMA)
    found = [(r["lang_pred"], r["rejected"]) for r in language_id.identify(odd, models).collect()]
    assert found[:3] == [("und", True)] * 3 and found[3][1]
    assert language_id.train(odd.selectExpr("*", "'aa' AS lang").limit(0), "text", "lang") is None
    assert {r["lang_pred"] for r in language_id.identify(odd, None).collect()} == {"und"}


def test_every_language_gets_training_text(spark):
    # Made-up texts, each as long as the whole sample of its language may be.
    rows = [(f"{'abcdefghij'[i]}{'klmnopqrst'[lang % 10]} " * 20, f"l{lang:02}") for lang in range(20) for i in range(10)]
    models = language_id.train(spark.createDataFrame(rows, "text string, lang string"), "text", "lang", max_chars=60)
    assert models.languages == [f"l{lang:02}" for lang in range(20)]


def test_repeated_items_count_once(spark):
    items = spark.createDataFrame([(1, "ma lo ti"), (1, "ma lo ti"), (1, "re su"), (2, "ka")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "x ma lo ti re su")], SCHEMA)
    found = winnowing.contamination(docs, items).first()
    assert (found["n_hit"], found["n_items"], found["items_sha256"]) == (5, 1, hashlib.sha256(b"1").hexdigest())


def test_very_long_words_are_scored_in_parts(spark, monkeypatch):
    rows = [("en", "the cat and the dog " * 40), ("xx", "zzyx qwzz yxzz " * 40)]
    models = language_id.train(spark.createDataFrame(rows, "lang string, text string"), "text", "lang")
    whole = language_id.score_texts(models, ["thecat" * 500])
    monkeypatch.setattr(language_id, "WORD_CHARS", 100)
    sizes = []
    bits = language_id.LanguageModels._word_bits
    monkeypatch.setattr(language_id.LanguageModels, "_word_bits", lambda self, words: sizes.append(sum(map(len, words))) or bits(self, words))
    parts = language_id.score_texts(models, ["thecat" * 500])
    assert max(sizes) <= 200 and abs(parts[0] - whole[0]).max() < 0.2 and parts[0].argmin() == whole[0].argmin()


def test_line_dedup_equals_plain_counts(spark):
    """Every line that more than the allowed share of a source's distinct pages has goes; others stay."""
    import random

    rng = random.Random(4)
    lines = [f"line {i}" for i in range(30)]
    rows = [(i, f"s{i % 3}", "\n".join(rng.choices(lines, weights=[8, 4, *[1] * 28], k=4))) for i in range(120)]
    found = {r["doc_id"]: r["text"] for r in line_dedup.drop_boilerplate(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()}
    pages = {s: {t for _, own, t in rows if own == s} for s in ("s0", "s1", "s2")}
    on = {(s, line): sum(line in t.split("\n") for t in own) for s, own in pages.items() for line in lines}
    dropped = {(s, x) for (s, x), n in on.items() if n >= line_dedup.MIN_PAGES and n > line_dedup.MAX_RATIO * len(pages[s])}
    assert 0 < len(dropped) < len(on)
    for i, source, text in rows:
        assert found[i] == "\n".join(x for x in text.split("\n") if (source, x) not in dropped)


def test_shards_keep_groups_whole_by_propagation(spark):
    """Groups of many sizes on half of the rows end up in one shard each."""
    rows = [(i, f"copy {g}") for g, n in enumerate([60, 40, 20, 10, 10, 5, 5, *[2] * 40]) for i in range(n)] + [(0, f"own {i}") for i in range(230)]
    found = sharding.balanced_shards(spark.createDataFrame(rows, SCHEMA), "doc_id", "text", shards=4).collect()
    sizes = Counter(r["shard"] for r in found)
    assert max(sizes.values()) - min(sizes.values()) <= 1
    shards = {}
    for r in found:
        shards.setdefault(r["text_crc32"], set()).add(r["shard"])
    assert all(len(s) == 1 for s in shards.values())
