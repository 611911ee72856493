"""Each job on the odd tables (nulls, repeats, hot keys) against brute force."""

from collections import Counter, defaultdict

import pandas as pd
import pytest

from kvflow.plans import file_reports, log_reports, records, sampling
from tests import brute as B
from tests.conftest import read_pandas, rows_of


@pytest.fixture(scope="module")
def rows(odd_dir):
    return read_pandas(odd_dir, "topic_records")


@pytest.fixture(scope="module")
def recs(rows):
    return B.records(rows)


def by_key(tuples, n):
    return {t[:n]: t[n:] for t in tuples}


def test_random_bucket(spark, odd_dir, recs):
    got = rows_of(sampling.random_bucket(spark, odd_dir), ["topic", "partition", "offset", "bucket"])
    exp = [(t, p, o, B.bucket(t, p, o)) for t, p, o in zip(recs.topic, recs.partition, recs.offset)]
    assert sorted(got) == sorted(exp)


def test_bernoulli_sample(spark, odd_dir, recs):
    got = rows_of(sampling.bernoulli_sample(spark, odd_dir))
    k = B.kept(recs)
    exp = [(t, p, o, B.dec(a), B.dec(b)) for t, p, o, a, b in zip(k.topic, k.partition, k.offset, k.key, k.value)]
    assert sorted(got, key=repr) == sorted(exp, key=repr)


def test_decode_encode_records(spark, odd_dir, recs):
    got = by_key(rows_of(records.decode_records(spark, odd_dir)), 3)
    enc = by_key(rows_of(records.encode_records(spark, odd_dir)), 3)
    assert len(got) == len(recs) == len(enc)
    for t, p, o, k, v in zip(recs.topic, recs.partition, recs.offset, recs.key, recs.value):
        assert got[(t, p, o)] == (B.dec(k), B.dec(v), B.utf8_ok(k), B.utf8_ok(v))
        ek, ev = enc[(t, p, o)]
        assert ek == (None if k is None else B.dec(k).encode())
        assert ev == (None if v is None else B.dec(v).encode())


def test_drop_metadata(spark, odd_dir, rows):
    got = Counter(rows_of(records.drop_metadata(spark, odd_dir)))
    exp = Counter((None if k is None else bytes(k), None if v is None else bytes(v)) for k, v in zip(rows.key, rows.value))
    assert got == exp


def test_format_line(spark, odd_dir, recs):
    got = by_key(rows_of(records.format_line_job(spark, odd_dir)), 3)
    exp = {(t, p, o): (B.line(k, v),) for t, p, o, k, v in zip(recs.topic, recs.partition, recs.offset, recs.key, recs.value)}
    assert got == exp


def test_number_jobs(spark, odd_dir, recs):
    num = recs[recs.topic == "demo-num"]
    raw = {(p, o): B.dec(v) for p, o, v in zip(num.partition, num.offset, num.value)}
    parsed = by_key(rows_of(records.parse_long_job(spark, odd_dir)), 2)
    assert parsed == {k: (t, B.parse_long(t)) for k, t in raw.items()}
    valid = {k: B.parse_long(t) for k, t in raw.items() if B.parse_long(t) is not None}
    assert by_key(rows_of(records.double_long_job(spark, odd_dir)), 2) == {k: (n, B.wrap(2 * n)) for k, n in valid.items()}
    assert by_key(rows_of(records.long_to_text_job(spark, odd_dir)), 2) == {k: (str(B.wrap(2 * n)),) for k, n in valid.items()}
    fmt = {k: (f"({n % 1000},{n % 10000},{n % 10 + 1})",) for k, n in valid.items()}
    assert by_key(rows_of(records.format_triple_job(spark, odd_dir)), 2) == fmt


def test_map_values(spark, odd_dir, recs):
    got = by_key(rows_of(records.map_values_job(spark, odd_dir)), 3)
    exp = {
        (t, p, o): (B.dec(k), B.doubled_text(B.dec(v)))
        for t, p, o, k, v in zip(recs.topic, recs.partition, recs.offset, recs.key, recs.value)
    }
    assert got == exp


def test_process_records(spark, odd_dir, recs):
    got = sorted(rows_of(records.process_records_job(spark, odd_dir)), key=repr)
    exp = []
    kv = recs[recs.topic == "demo-kv"]
    for p, o, k, v in zip(kv.partition, kv.offset, kv.key, kv.value):
        text = B.dec(v)
        if text is None:
            continue
        if text.startswith("("):
            text = text[1:]
        if text.endswith(")"):
            text = text[:-1]
        for i, piece in enumerate(text.split(","), 1):
            exp.append((p, o, i, B.dec(k), piece))
    assert got == sorted(exp, key=repr)


def test_record_trace(spark, odd_dir, rows):
    got = Counter(rows_of(records.record_trace(spark, odd_dir), ["stage", "partition", "offset", "key", "value"]))
    kv = rows[rows.topic == "demo-kv"]
    exp = Counter(("hashing", p, o, B.dec(k), B.dec(v)) for p, o, k, v in zip(kv.partition, kv.offset, kv.key, kv.value))
    assert got == exp


def test_quarantine_and_triples(spark, odd_dir, recs):
    num = recs[recs.topic == "demo-num"]
    exp = {
        (p, o): (B.dec(k), B.dec(v), B.number_reason(v))
        for p, o, k, v in zip(num.partition, num.offset, num.key, num.value)
        if B.number_reason(v) is not None
    }
    assert by_key(rows_of(records.quarantine_bad_numbers(spark, odd_dir)), 2) == exp
    kv = recs[recs.topic == "demo-kv"]
    exp = {(p, o): (*B.check_triple(B.dec(v)), B.dec(v)) for p, o, v in zip(kv.partition, kv.offset, kv.value)}
    got = by_key(rows_of(records.validate_triples(spark, odd_dir)), 2)
    assert got == exp


def test_invalid_utf8_report(spark, odd_dir, recs):
    exp = {}
    for t, g in recs.groupby("topic"):
        exp[(t,)] = (
            len(g),
            sum(k is not None and not B.utf8_ok(k) for k in g.key),
            sum(v is not None and not B.utf8_ok(v) for v in g.value),
            int(g.key.isna().sum()),
            int(g.value.isna().sum()),
        )
    assert by_key(rows_of(log_reports.invalid_utf8_report(spark, odd_dir)), 1) == exp


def test_duplicate_deliveries(spark, odd_dir, rows, recs):
    exp = {}
    for t, g in rows.groupby("topic"):
        r = B.records(g)
        resent = 0
        for _, s in B.group_sorted(r, ["partition"]):
            ks, vs = list(s.key), list(s.value)
            for i in range(1, len(s)):
                resent += B.same_bytes(ks[i], ks[i - 1]) and B.same_bytes(vs[i], vs[i - 1])
        exp[(t,)] = (len(g), len(r), len(g) - len(r), resent)
    assert by_key(rows_of(log_reports.duplicate_deliveries(spark, odd_dir)), 1) == exp


def test_offset_gaps_and_late(spark, odd_dir, recs):
    gaps, late = set(), set()
    for (t, p), g in B.group_sorted(recs, ["topic", "partition"]):
        offs = list(g.offset)
        for a, b in B.prev_pairs(offs):
            if b - a > 1:
                gaps.add((t, p, a, b, b - a - 1))
    assert set(rows_of(log_reports.offset_gaps(spark, odd_dir))) == gaps
    ct = recs[recs.timestampType == 0]
    for (t, p), g in B.group_sorted(ct, ["topic", "partition"]):
        best = None
        for o, ts in zip(g.offset, g.timestamp):
            if best is not None and ts < best:
                late.add((t, p, o, (best - ts) // pd.Timedelta(microseconds=1)))
            best = ts if best is None else max(best, ts)
    got = {(t, p, o, us) for t, p, o, _, us in rows_of(log_reports.late_records(spark, odd_dir))}
    assert got == late


def test_key_reports(spark, odd_dir, recs):
    keyed = recs[recs.key.notna()]
    parts, counts = defaultdict(set), Counter()
    for t, p, k in zip(keyed.topic, keyed.partition, keyed.key):
        parts[(t, bytes(k))].add(p)
        counts[(t, bytes(k))] += 1
    exp = {tk: (len(ps), counts[tk]) for tk, ps in parts.items() if len(ps) > 1}
    assert by_key(rows_of(log_reports.key_partition_consistency(spark, odd_dir)), 2) == exp
    got = rows_of(log_reports.heavy_hitter_keys(spark, odd_dir))
    exp_hh = []
    totals = recs.groupby("topic").size()
    for t in sorted(set(recs.topic)):
        ranked = sorted(((-c, k) for (tt, k), c in counts.items() if tt == t))[:10]
        for i, (c, k) in enumerate(ranked, 1):
            exp_hh.append((t, i, k, k.decode("utf-8", "replace"), -c, -c / totals[t]))
    assert sorted(got) == sorted(exp_hh)


def test_approx_reports(spark, odd_dir, recs):
    keyed = recs[recs.key.notna()]
    true = {t: len({bytes(k) for k in g.key}) for t, g in keyed.groupby("topic")}
    for t, est in rows_of(log_reports.approx_distinct_keys(spark, odd_dir)):
        assert abs(est - true.get(t, 0)) <= 0.05 * true.get(t, 0)
    num = recs[recs.topic == "demo-num"]
    vals = defaultdict(list)
    for p, v in zip(num.partition, num.value):
        n = B.parse_long(B.dec(v))
        if n is not None:
            vals[p].append(n)
    got = rows_of(log_reports.approx_value_quantiles(spark, odd_dir))
    assert {(p, q) for p, q, _ in got} == {(p, q) for p in vals for q in (0.5, 0.9, 0.99)}
    for p, q, v in got:
        xs = vals[p]
        assert v in xs
        assert sum(x < v for x in xs) <= (q + 0.01) * len(xs)
        assert sum(x <= v for x in xs) >= (q - 0.01) * len(xs)


def test_sample_counts(spark, odd_dir, recs):
    sizes = by_key(rows_of(sampling.sample_sizes_by_percentage(spark, odd_dir)), 2)
    est = by_key(rows_of(sampling.sample_estimated_totals(spark, odd_dir)), 1)
    for t, g in recs.groupby("topic"):
        bs = [B.bucket(t, p, o) for p, o in zip(g.partition, g.offset)]
        for pct in (0, 1, 10, 50, 100):
            assert sizes[(t, pct)] == (sum(b < pct for b in bs),)
        n10 = sum(b < 10 for b in bs)
        assert est[(t,)][0] == n10
        assert abs(est[(t,)][1] - len(g)) <= 12 * len(g) ** 0.5 + 10


def test_shard_leftovers(spark, odd_dir, rows, recs):
    got = by_key(rows_of(sampling.shard_leftovers(spark, odd_dir)), 1)
    kv_rows, kv = rows[rows.topic == "demo-kv"], recs[recs.topic == "demo-kv"]
    exp = {}
    for p, g in kv.groupby("partition"):
        k = sum(B.bucket("demo-kv", p, o) < 10 for o in g.offset)
        exp[(p,)] = (int((kv_rows.partition == p).sum()), len(g), k, k // 100, k % 100)
    assert got == exp


def test_chunks(spark, odd_dir, recs):
    num = B.numbered(B.kept(recs))
    got = by_key(rows_of(sampling.count_chunks(spark, odd_dir)), 3)
    exp = {(t, p, o): (s, c, f) for t, p, o, s, c, f in zip(num.topic, num.partition, num.offset, num.seq, num.chunk_no, num.full)}
    assert got == exp
    chunks = B.chunk_rows(num)
    assert by_key(rows_of(sampling.chunk_counts(spark, odd_dir)), 3) == {
        (c["topic"], c["partition"], c["chunk_no"]): (c["n_records"],) for c in chunks
    }
    assert by_key(rows_of(sampling.chunk_bodies(spark, odd_dir)), 3) == {
        (c["topic"], c["partition"], c["chunk_no"]): (c["body"],) for c in chunks
    }


def test_sample_slice_and_names(spark, odd_dir, recs):
    kv = recs[recs.topic == "demo-kv"]
    chunks = B.chunk_rows(B.numbered(B.kept(kv)))
    exp = {
        (c["partition"], c["chunk_no"]): (
            c["n_records"], c["first_offset"], c["last_offset"],
            B.file_name(f"{B.RUN}-demo-kv-{c['partition']}", c["chunk_no"]), c["body_md5"],
        )
        for c in chunks
    }
    assert by_key(rows_of(sampling.sample_slice(spark, odd_dir)), 2) == exp
    all_num = B.numbered(kv)
    full = {(p, c) for p, c, f in zip(all_num.partition, all_num.chunk_no, all_num.full) if f}
    exp_names = {(p, c): (B.file_name(f"{B.RUN}-demo-kv-{p}", c),) for p, c in full}
    assert by_key(rows_of(sampling.chunk_file_names(spark, odd_dir)), 2) == exp_names


def test_salted_chunks(spark, odd_dir, recs):
    num = recs[recs.topic == "demo-num"].copy()
    num["salt"] = [B.h(f"salt:{p}:{o}") % 4 for p, o in zip(num.partition, num.offset)]
    n = B.numbered(num, shard=("partition", "salt"))
    exp = {}
    for (p, s, c), g in n[n.full].groupby(["partition", "salt", "chunk_no"]):
        exp[(p, s, c)] = (len(g), int(g.offset.min()), int(g.offset.max()), B.file_name(f"{B.RUN}-demo-num-{p}-{s}", c))
    assert by_key(rows_of(sampling.salted_chunks(spark, odd_dir)), 3) == exp


def test_double_then_sample(spark, odd_dir, recs):
    num = recs[recs.topic == "demo-num"].copy()
    num["value"] = [None if B.doubled_text(B.dec(v)) is None else B.doubled_text(B.dec(v)).encode() for v in num.value]
    chunks = B.chunk_rows(B.numbered(B.kept(num)), full_only=True)
    exp = {
        (c["partition"], c["chunk_no"]): (100, B.file_name(f"{B.RUN}-demo-num-{c['partition']}", c["chunk_no"]), c["body_md5"])
        for c in chunks
    }
    assert by_key(rows_of(sampling.double_then_sample(spark, odd_dir)), 2) == exp


def test_consumers(spark, odd_dir, recs):
    commits = read_pandas(odd_dir, "consumer_commits")
    latest = {}
    for g, t, p, o, ct in zip(commits.group_id, commits.topic, commits.partition, commits.offset, commits.commit_time):
        key = (g, t, p)
        if key not in latest or (ct, o) > latest[key]:
            latest[key] = (ct, o)
    offs = defaultdict(list)
    for t, p, o in zip(recs.topic, recs.partition, recs.offset):
        offs[(t, p)].append(o)
    exp = {}
    for (g, t, p), (_, c) in latest.items():
        os_ = offs.get((t, p))
        end = max(os_) + 1 if os_ else None
        exp[(g, t, p)] = (c, end, None if end is None else end - c, sum(o >= c for o in os_ or []))
    assert by_key(rows_of(log_reports.consumer_lag(spark, odd_dir)), 3) == exp
    dedup = commits.drop_duplicates()
    rew = set()
    for (g, t, p), grp in dedup.groupby(["group_id", "topic", "partition"]):
        s = grp.sort_values(["commit_time", "offset"])
        ol, cl = list(s.offset), list(s.commit_time)
        for i in range(1, len(s)):
            if ol[i] < ol[i - 1]:
                rew.add((g, t, p, cl[i].to_pydatetime(), ol[i], ol[i - 1]))
    got = {(g, t, p, ct, o, po) for g, t, p, ct, o, po in rows_of(log_reports.commit_rewinds(spark, odd_dir))}
    assert {r[:3] + r[4:] for r in got} == {r[:3] + r[4:] for r in rew}
    pts = {p: o for (g, t, p), (_, o) in latest.items() if g == "sampler-eval" and t == "demo-kv"}
    kv = recs[recs.topic == "demo-kv"]
    exp_r = {
        (p, o): (B.dec(k), B.dec(v), pts.get(p))
        for p, o, k, v in zip(kv.partition, kv.offset, kv.key, kv.value)
        if p not in pts or o >= pts[p]
    }
    assert by_key(rows_of(log_reports.resume_from_commits(spark, odd_dir)), 2) == exp_r


def test_catalog_and_ranges(spark, odd_dir, rows, recs):
    cat = read_pandas(odd_dir, "topic_catalog")
    parts = dict(zip(cat.topic, cat.partitions))
    exp = {}
    for (t, p), g in recs.groupby(["topic", "partition"]):
        if t not in parts:
            exp[(t, p)] = ("unknown_topic", len(g))
        elif p < 0 or p >= parts[t]:
            exp[(t, p)] = ("bad_partition", len(g))
    assert by_key(rows_of(log_reports.records_outside_catalog(spark, odd_dir)), 2) == exp
    got = by_key(rows_of(log_reports.partition_offset_ranges(spark, odd_dir)), 2)
    for (t, p), g in rows.groupby(["topic", "partition"]):
        n_rows, n_rec, lo, hi, tlo, thi = got[(t, p)]
        assert (n_rows, n_rec, lo, hi) == (len(g), g.offset.nunique(), g.offset.min(), g.offset.max())
        assert (tlo, thi) == (g.timestamp.min().tz_convert(None).to_pydatetime(), g.timestamp.max().tz_convert(None).to_pydatetime())


def test_landing_profile_and_lines(spark, odd_dir):
    files = read_pandas(odd_dir, "landing_files")
    md5s = Counter(B.md5hex(bytes(c)) for c in files.content)
    exp, exp_lines = {}, set()
    for path, c in zip(files.path, files.content):
        c = bytes(c)
        text = c.decode("utf-8", "replace")
        lines = B.split_lines(text)
        crlf = text.count("\r\n")
        cr, lf = text.count("\r") - crlf, text.count("\n") - crlf
        style = "none" if crlf + cr + lf == 0 else "lf" if crlf == cr == 0 else "crlf" if lf == cr == 0 else "mixed"
        exp[(path,)] = (len(lines), sum(x == "" for x in lines), style, c[:3] == b"\xef\xbb\xbf", B.utf8_ok(c), B.md5hex(c), md5s[B.md5hex(c)])
        exp_lines |= {(path, i, None, x) for i, x in enumerate(lines, 1)}
    assert by_key(rows_of(file_reports.landing_file_profile(spark, odd_dir)), 1) == exp
    assert set(rows_of(records.ingest_text_files(spark, odd_dir))) == exp_lines


def test_sample_text_files(spark, odd_dir):
    files = read_pandas(odd_dir, "landing_files")
    kept = []
    for path, c in zip(files.path, files.content):
        for i, x in enumerate(B.split_lines(bytes(c).decode("utf-8", "replace")), 1):
            if B.h(f"42:{path}:{i}") % 100 < 10:
                kept.append((path.encode("utf-8"), i, path, x))
    kept.sort()
    exp = {}
    for c in range(len(kept) // 100):
        part = kept[c * 100 : (c + 1) * 100]
        body = "".join(f"null,{x}\n" for *_, x in part)
        exp[(c,)] = (100, part[0][2], part[0][1], B.md5hex(body.encode("utf-8")))
    assert by_key(rows_of(sampling.sample_text_files(spark, odd_dir)), 1) == exp


def test_sink_file_reports(spark, odd_dir):
    files = read_pandas(odd_dir, "sink_files")
    exp, seqs = {}, defaultdict(set)
    for path, c in zip(files.path, files.content):
        c = bytes(c)
        name, kind, writer, n = B.classify(path)
        n_lines = c.count(b"\n")
        exp[(path,)] = (name, kind, writer, n, n_lines, kind == "sample" and c.endswith(b"\n") and n_lines == 100)
        if kind == "sample":
            seqs[writer].add(n)
    assert by_key(rows_of(file_reports.sink_file_audit(spark, odd_dir)), 1) == exp
    gaps = {(w, i) for w, ns in seqs.items() for i in range(max(ns)) if i not in ns}
    assert set(rows_of(file_reports.sink_chunk_gaps(spark, odd_dir))) == gaps


def test_synthetic_and_feed(spark, small_dir):
    rows = read_pandas(small_dir, "topic_records")
    got = dict(rows_of(records.synthetic_triples(spark, small_dir)))
    assert len(got) == len(rows)
    assert [got[i] for i in range(3)] == ["(917,2525,2)", "(88,4454,2)", "(486,6381,3)"]
    assert all(got[i] == B.triple(i) for i in range(0, len(rows), 97))
    feed = by_key(rows_of(records.generate_triple_feed(spark, small_dir)), 2)
    kv = rows[rows.topic == "demo-kv"].drop_duplicates(["partition", "offset"])
    assert feed == {(p, o): (None, B.triple(p, o)) for p, o in zip(kv.partition, kv.offset)}


def test_sample_field_balance(spark, odd_dir, recs):
    import statistics

    kv = recs[recs.topic == "demo-kv"]
    vals = {f: [] for f in "abc"}
    samp = {f: [] for f in "abc"}
    for p, o, v in zip(kv.partition, kv.offset, kv.value):
        ok, a, b, c = B.check_triple(B.dec(v))
        if ok:
            for f, x in zip("abc", (a, b, c)):
                vals[f].append(x)
                if B.bucket("demo-kv", p, o) < 10:
                    samp[f].append(x)
    got = {r[0]: r[1:] for r in rows_of(sampling.sample_field_balance(spark, odd_dir))}
    for f in "abc":
        n, mean, ns, ms, z = got[f]
        assert (n, ns) == (len(vals[f]), len(samp[f]))
        assert abs(mean - statistics.fmean(vals[f])) < 1e-6 and abs(ms - statistics.fmean(samp[f])) < 1e-6
        se = statistics.pstdev(vals[f]) / len(samp[f]) ** 0.5 * (1 - len(samp[f]) / len(vals[f])) ** 0.5
        assert abs(z - (ms - mean) / se) < 1e-6
        assert abs(z) < 4


def test_commit_latency_across_blocks(spark, odd_dir, recs):
    import bisect

    from kvflow.operators.consumers import commit_to_log_latency
    from kvflow.sources import tables

    commits = read_pandas(odd_dir, "consumer_commits").drop_duplicates(["group_id", "topic", "partition", "commit_time", "offset"])
    by_part = {}
    for (t, p), g in recs.groupby(["topic", "partition"]):
        g = g.sort_values("offset")
        by_part[(t, p)] = (list(g.offset), list(g.timestamp))
    exp = {}
    for g, t, p, ct, o in zip(commits.group_id, commits.topic, commits.partition, commits.commit_time, commits.offset):
        offs, tss = by_part.get((t, p), ([], []))
        i = bisect.bisect_left(offs, o) - 1
        cov = (offs[i], tss[i]) if i >= 0 else (None, None)
        lat = None if cov[1] is None else (ct - cov[1]) // pd.Timedelta(microseconds=1)
        exp[(g, t, p, ct.tz_convert(None).to_pydatetime(), o)] = (cov[0], lat)
    df = commit_to_log_latency(
        tables.load(spark, odd_dir, tables.CONSUMER_COMMITS), tables.load(spark, odd_dir, tables.TOPIC_RECORDS), block_size=16
    )
    got = {r[:5]: (r[5], r[7]) for r in rows_of(df)}
    assert got == exp


def test_commit_rewinds_across_time_blocks(spark, odd_dir):
    from kvflow.operators.consumers import commit_rewinds
    from kvflow.sources import tables

    commits = read_pandas(odd_dir, "consumer_commits").drop_duplicates()
    exp = set()
    for (g, t, p), grp in commits.groupby(["group_id", "topic", "partition"]):
        s = grp.sort_values(["commit_time", "offset"])
        ol, cl = list(s.offset), list(s.commit_time)
        exp |= {(g, t, p, cl[i].tz_convert(None).to_pydatetime(), ol[i], ol[i - 1]) for i in range(1, len(s)) if ol[i] < ol[i - 1]}
    df = commit_rewinds(tables.load(spark, odd_dir, tables.CONSUMER_COMMITS), block_us=60_000_000)
    assert set(rows_of(df)) == exp and exp
