"""Plain Python versions of the corpus operators, and made-up documents for them."""

import random
import re

WORDS = ["ma", "lo", "ti", "re", "su", "ka", "vo", "né", "3x", "Gu"]


def documents(n=60, seed=1):
    """Made-up (doc_id, text) rows with copies, near copies, nulls, and empty, odd and long texts."""
    rng = random.Random(seed)
    texts = [" ".join(rng.choices(WORDS, k=rng.randint(1, 60))) for _ in range(n)]
    for i in range(0, n, 4):
        words = texts[i].split()
        words[rng.randrange(len(words))] = "zz"
        texts.append(" ".join(words))
        texts.append(texts[i].upper() if i % 8 else texts[i])
    texts += [None, "", " \n\t ", "ma", "ma", "...!", " ".join(rng.choices(WORDS, k=5000)), "\x00 a b <|endoftext|> c"]
    rng.shuffle(texts)
    return list(enumerate(texts))


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def components(keys, linked):
    root = {k: k for k in keys}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in enumerate(sorted(keys)):
        for b in sorted(keys)[i + 1 :]:
            if linked(a, b):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {k: find(k) for k in keys}


def shingles(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    if len(words) < n:
        return {tuple(words)} if words else set()
    return set(zip(*(words[i:] for i in range(n))))
