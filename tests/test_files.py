"""Chunk files on disk: exact bytes, never overwritten, reruns idempotent."""

import os
from kvflow.plans import records, sampling
from kvflow.session import new_work_dir
from kvflow.sources.files import read_chunk_files, write_chunk_files, write_if_absent
from tests import brute as B
from tests.conftest import read_pandas, rows_of


def local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def test_chunk_file_bytes(spark):
    folder = new_work_dir(spark, "test_chunk_bytes")
    # Made-up bodies: a value with an inner newline and non-ASCII text.
    chunks = spark.createDataFrame([("a_0_sample.csv", "null,x\nk,multi\nline"), ("a_1_sample.csv", "é,ü")], "file_name string, body string")
    write_chunk_files(chunks, folder)
    got = {r.file_name: bytes(r.content) for r in read_chunk_files(spark, folder).collect()}
    assert got == {"a_0_sample.csv": b"null,x\nk,multi\nline\n", "a_1_sample.csv": "é,ü\n".encode()}


def test_names_stand_for_themselves(spark):
    folder = f"{new_work_dir(spark, 'test_names')}/copy of 5%20 #é"  # made-up name
    write_chunk_files(spark.createDataFrame([("a b%20#.csv", "x")], "file_name string, body string"), folder)
    assert [(r.file_name, bytes(r.content)) for r in read_chunk_files(spark, folder).collect()] == [("a b%20#.csv", b"x\n")]


def test_write_if_absent_keeps_present(spark):
    folder = new_work_dir(spark, "test_absent")
    chunks = spark.createDataFrame([("n_0_sample.csv", "a"), ("n_1_sample.csv", "b")], "file_name string, body string")
    present = spark.createDataFrame([("hdfs://x/samples/n_0_sample.csv",), ("hdfs://x/samples/.n_1_sample.csv.crc",)], "path string")
    flags = {r.file_name: r.written for r in write_if_absent(chunks, present, folder).collect()}
    assert flags == {"n_0_sample.csv": False, "n_1_sample.csv": True}
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).select("path")
    again = write_if_absent(chunks, listing.unionByName(present), folder).collect()
    assert not any(r.written for r in again)
    assert {r.file_name for r in read_chunk_files(spark, folder).collect()} == {"n_1_sample.csv"}


def test_rerun_and_write_jobs(spark, odd_dir):
    rows = read_pandas(odd_dir, "topic_records")
    sink = read_pandas(odd_dir, "sink_files")
    present = {p.rsplit("/", 1)[-1] for p in sink.path}
    kv = B.records(rows[rows.topic == "demo-kv"])
    full = B.chunk_rows(B.numbered(kv), full_only=True)
    names = {(c["partition"], c["chunk_no"]): B.file_name(f"{B.RUN}-demo-kv-{c['partition']}", c["chunk_no"]) for c in full}
    got = {(p, c): (n, w, m) for p, c, n, w, m in rows_of(sampling.sample_to_files_rerun(spark, odd_dir))}
    assert got == {k: (names[k], names[k] not in present, c["body_md5"]) for k, c in zip(names, full)}
    folder_rows = rows_of(sampling.write_if_absent_job(spark, odd_dir))
    new = {n: m for n, o, _, m in folder_rows if o == "new"}
    assert new == {names[k]: c["body_md5"] for k, c in zip(names, full) if names[k] not in present}
    assert sum(o == "present" for _, o, _, _ in folder_rows) == len(sink)
    lines = B.records(rows[rows.topic == "demo-lines"])
    exp = {}
    for c in B.chunk_rows(B.numbered(lines), full_only=True):
        data = (c["body"] + "\n").encode()
        exp[B.file_name(f"{B.RUN}-demo-lines-{c['partition']}", c["chunk_no"])] = (len(data), data.count(b"\n"), B.md5hex(data))
    assert {r[0]: r[1:] for r in rows_of(sampling.write_chunk_files_job(spark, odd_dir))} == exp
