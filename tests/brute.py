"""Plain-Python statements of what each job returns, row by row.

Slow and single-machine on purpose: they restate each rule directly so the
Spark jobs can be checked against them on small tables.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import pandas as pd

SEED = 42
SIZE = 100
RUN = "run-2f6b1c0a"
IDENT = ["topic", "partition", "offset"]


def md5hex(data: bytes) -> str:
    return hashlib.md5(data).hexdigest()


def h(text: str) -> int:
    return int(md5hex(text.encode("utf-8"))[:8], 16)


def bucket(topic, partition, offset, seed=SEED) -> int:
    return h(f"{seed}:{topic}:{partition}:{offset}") % 100


def dec(b):
    return None if b is None else bytes(b).decode("utf-8", "replace")


def utf8_ok(b) -> bool:
    if b is None:
        return True
    try:
        bytes(b).decode("utf-8")
        return True
    except UnicodeDecodeError:
        return False


def same_bytes(a, b) -> bool:
    """Byte equality where null equals null and differs from empty."""
    if a is None or b is None:
        return a is None and b is None
    return bytes(a) == bytes(b)


def nz(s):
    return "null" if s is None else s


def line(k, v, sep=","):
    return nz(dec(k)) + sep + nz(dec(v))


def records(rows: pd.DataFrame) -> pd.DataFrame:
    return rows.drop_duplicates(IDENT).reset_index(drop=True)


STRICT = re.compile(r"[+-]?[0-9]+")


def parse_long(text):
    if text is None or not STRICT.fullmatch(text):
        return None
    n = int(text)
    return n if -(2**63) <= n < 2**63 else None


def wrap(n: int) -> int:
    n &= (1 << 64) - 1
    return n - (1 << 64) if n >= 1 << 63 else n


def doubled_text(text):
    n = parse_long(text)
    return None if n is None else str(wrap(2 * n))


def split_lines(text: str) -> list[str]:
    if text == "":
        return []
    body = re.sub(r"(\r\n|\r|\n)\Z", "", text)
    return re.split(r"\r\n|\r|\n", body)


def kept(recs: pd.DataFrame, pct=10) -> pd.DataFrame:
    mask = [bucket(t, p, o) < pct for t, p, o in zip(recs.topic, recs.partition, recs.offset)]
    return recs[mask]


def numbered(recs: pd.DataFrame, shard=("topic", "partition")) -> pd.DataFrame:
    r = recs.sort_values([*shard, "offset"]).copy()
    r["seq"] = r.groupby(list(shard)).cumcount()
    r["chunk_no"] = r["seq"] // SIZE
    tot = r.groupby(list(shard))["seq"].transform("count")
    r["full"] = r["chunk_no"] < tot // SIZE
    return r


def chunk_rows(num: pd.DataFrame, shard=("topic", "partition"), full_only=False):
    out = []
    for key, g in num.groupby([*shard, "chunk_no"], sort=True):
        g = g.sort_values("offset")
        if full_only and len(g) < SIZE:
            continue
        lines = [line(k, v) for k, v in zip(g.key, g.value)]
        body = "\n".join(lines)
        out.append(
            dict(zip([*shard, "chunk_no"], key))
            | dict(
                n_records=len(g),
                first_offset=int(g.offset.iloc[0]),
                last_offset=int(g.offset.iloc[-1]),
                body=body,
                body_md5=md5hex((body + "\n").encode("utf-8")),
            )
        )
    return out


def file_name(writer: str, chunk_no: int) -> str:
    return f"{writer}_{chunk_no}_sample.csv"


def triple(*identity, seed=SEED):
    ident = ":".join(str(x) for x in identity)
    a = h(f"{seed}:a:{ident}") % 1000
    b = h(f"{seed}:b:{ident}") % 10000
    c = h(f"{seed}:c:{ident}") % 10 + 1
    return f"({a},{b},{c})"


def prev_pairs(values: list) -> list[tuple]:
    """(previous, current) for a sorted list."""
    return list(zip(values, values[1:]))


def group_sorted(recs: pd.DataFrame, shard, order="offset"):
    for key, g in recs.sort_values([*shard, order]).groupby(list(shard), sort=True):
        yield key, g


WHITESPACE = set(
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
    "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)  # the Unicode White_Space property


def number_reason(b):
    if b is None:
        return "null"
    if len(b) == 0:
        return "empty"
    if not utf8_ok(b):
        return "not_utf8"
    t = bytes(b).decode("utf-8")
    if parse_long(t) is not None:
        return None
    if any(ch in WHITESPACE for ch in t):
        return "whitespace"
    if STRICT.fullmatch(t):
        return "out_of_range"
    return "not_integer"


TRIPLE = re.compile(r"\(([0-9]+),([0-9]+),([0-9]+)\)")


def check_triple(text):
    m = TRIPLE.fullmatch(text) if text is not None else None
    if not m:
        return False, None, None, None
    a, b, c = (int(x) for x in m.groups())
    ok = 0 <= a <= 999 and 0 <= b <= 9999 and 1 <= c <= 10
    return (True, a, b, c) if ok else (False, None, None, None)


SAMPLE_NAME = re.compile(r"(.+)_([0-9]+)_sample\.csv")


def classify(path: str):
    name = path.rsplit("/", 1)[-1]
    if name.startswith(".") or name.startswith("_") or "/_temporary/" in path:
        return name, "hidden", None, None
    m = SAMPLE_NAME.fullmatch(name)
    if m:
        return name, "sample", m.group(1), int(m.group(2))
    return name, "other", None, None


def counter_of(rows) -> Counter:
    return Counter(tuple(r) for r in rows)



