"""Folders of files: landed text files in, chunk files out.

Folders are read with Spark's `binaryFile` source, whose rows (path,
modificationTime, length, content) are also the shape of a folder listing.

Chunk files are written flat, each under its exact name, by the executors
holding the chunks (`mapInPandas` with `pyarrow.fs`, which reaches local
disks, HDFS and object stores). Each file appears whole under its name, and a
name that already exists is skipped, so a file is never overwritten and a
retried task rewrites nothing; see `create_file` for two writers at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kvflow.functions import decode_utf8, split_lines
from kvflow.session import materialize

WRITE_REPORT_SCHEMA = "file_name string, written boolean, n_bytes bigint"


def filesystem_of(folder: str):
    """(pyarrow filesystem, path) for a local path or a file:, hdfs:, s3:, gs: URI.

    As in Spark, the path stands for itself: it may hold spaces, '%' or '#', and
    nothing in it is an escape.
    """
    from urllib.parse import quote

    from pyarrow import fs

    uri = folder
    if uri.startswith("file:") and not uri.startswith("file://"):
        uri = "file://" + uri[len("file:"):]
    if "://" not in uri:
        return fs.LocalFileSystem(), uri.rstrip("/")
    scheme, place = uri.split("://", 1)
    host, slash, path = place.partition("/")
    filesystem, path = fs.FileSystem.from_uri(f"{scheme}://{host}{slash}{quote(path)}")
    return filesystem, path.rstrip("/")


def folder_has_files(folder: str) -> bool:
    """True when `folder` exists and holds at least one visible data file."""
    from pyarrow import fs

    filesystem, base = filesystem_of(folder)
    if filesystem.get_file_info(base).type == fs.FileType.NotFound:
        return False
    folders = [base]
    while folders:  # one folder at a time, up to the first file
        for info in filesystem.get_file_info(fs.FileSelector(folders.pop())):
            if info.base_name.startswith((".", "_")):
                continue
            if info.type == fs.FileType.File:
                return True
            folders.append(info.path)
    return False


def read_folder(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Files under `path` as rows of path, modificationTime, length, content.

    Names starting with '_' or '.' are skipped, as Spark skips them.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(path)


def file_name_of(path) -> Column:
    """The part of a path after the last '/'."""
    p = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(p, r"([^/]*)$", 1)


def file_lines(files: DataFrame, path: str = "path", content: str = "content", keep=()) -> DataFrame:
    """One row per line of each file: path, line_no (1-based), line text and the columns in `keep`.

    Lines end at LF, CRLF or a lone CR; a final line end starts no line and an
    empty file has none. Content is decoded as UTF-8 with U+FFFD for
    ill-formed bytes; a byte-order mark and spaces are kept.
    """
    return files.select(
        F.col(path).alias("path"),
        *keep,
        F.posexplode(split_lines(decode_utf8(content))).alias("_pos", "line"),
    ).select("path", (F.col("_pos") + 1).cast("long").alias("line_no"), "line", *keep)


def text_line_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the lines of text files dropped into `folder` as null-key
    records (path, key, value), ready for a topic sink.

    Lines end at LF, CRLF or a lone CR. Files are picked up once each, as they
    appear; the checkpoint remembers which were read.
    """
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    lines = reader.load(folder)
    return lines.select(
        F.col("_metadata.file_path").alias("path"), F.lit(None).cast("string").alias("key"), F.col("value")
    )


def create_file(filesystem, path: str, data: bytes) -> bool:
    """Write `data` as the new file `path`. False where a file has that name, which keeps its bytes.

    The file shows up whole: it is written under a hidden name first. Of two
    writers at once, the first wins on local disks (by a hard link) and on HDFS,
    whose rename refuses names in use. Object stores have no such step; there
    the later one can still replace the file.
    """
    import os
    import uuid

    from pyarrow import fs

    if filesystem.get_file_info(path).type != fs.FileType.NotFound:
        return False
    folder, name = path.rsplit("/", 1)
    hidden = f"{folder}/.{name}.{uuid.uuid4().hex}.tmp"
    with filesystem.open_output_stream(hidden) as stream:
        stream.write(data)
    try:
        if isinstance(filesystem, fs.LocalFileSystem):
            os.link(hidden, path)
        else:
            filesystem.move(hidden, path)
            return True
    except OSError:
        if filesystem.get_file_info(path).type == fs.FileType.NotFound:
            raise
        filesystem.delete_file(hidden)
        return False
    filesystem.delete_file(hidden)
    return True


FILES_AT_ONCE = 8  # written by one task; each mostly waits for the storage


def _file_writer(folder: str):
    """A function that writes texts under their names and returns the bytes of each,
    or None where the name exists or the name or text is null."""
    from concurrent.futures import ThreadPoolExecutor

    filesystem, base = filesystem_of(folder)
    filesystem.create_dir(base, recursive=True)

    def write(name: str | None, text: str | None) -> int | None:
        if name is None or text is None:
            return None
        data = (text + "\n").encode("utf-8")
        return len(data) if create_file(filesystem, f"{base}/{name}", data) else None

    def write_all(names, texts) -> list[int | None]:
        with ThreadPoolExecutor(FILES_AT_ONCE) as pool:
            return list(pool.map(write, names, texts))

    return write_all


def with_files_written(chunks: DataFrame, folder: str, name: str = "file_name", body: str = "body") -> DataFrame:
    """`chunks` without `body`; evaluating it writes each row's `body`, plus a final
    line feed, as the UTF-8 file `<folder>/<name>`.

    Rows with a null name or body write nothing, and names already present are
    left as they are, so that evaluating it again changes nothing.
    """
    filesystem, base = filesystem_of(folder)
    filesystem.create_dir(base, recursive=True)  # so that it can be read before a chunk fills

    def write(batches):
        put = _file_writer(folder)
        for batch in batches:
            put(batch.column(name).to_pylist(), batch.column(body).to_pylist())
            yield batch.drop_columns([body])

    return chunks.mapInArrow(write, chunks.drop(body).schema)


def write_chunk_files(
    chunks: DataFrame, folder: str, name: str = "file_name", body: str = "body", report: bool = True
) -> DataFrame | None:
    """Write each row's `body`, plus a final line feed, as one UTF-8 file
    `<folder>/<name>`; names already present are left as they are.

    Runs now. With `report`, returns one row per chunk, materialised in the
    checkpoint folder: file_name, written (false when a file of that name was
    already there) and n_bytes written. Without it, the writes run once and
    nothing is kept.
    """

    def write(batches):
        import pandas as pd

        put = _file_writer(folder)
        for pdf in batches:
            sizes = put(pdf["n"], pdf["b"])
            written = [n is not None for n in sizes]
            yield pd.DataFrame({"file_name": pdf["n"], "written": written, "n_bytes": pd.array(sizes, dtype="Int64")})

    pairs = chunks.select(F.col(name).alias("n"), F.col(body).alias("b"))
    written = pairs.mapInPandas(write, WRITE_REPORT_SCHEMA)
    if report:
        return materialize(written)
    written.write.format("noop").mode("overwrite").save()
    return None


def read_chunk_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files of a chunk folder: file_name plus the binaryFile columns."""
    files = read_folder(spark, folder)
    return files.select(file_name_of("path").alias("file_name"), "path", "modificationTime", "length", "content")


def write_if_absent(chunks: DataFrame, present: DataFrame, folder: str, name: str = "file_name", body: str = "body") -> DataFrame:
    """Write only chunks whose file name no present file has.

    `present` is a listing of the folder (a path column), e.g. `read_folder`.
    Returns the chunks without their bodies, materialised, with a `written` flag.
    Present files keep their bytes, whatever they hold.
    """
    names = present.select(file_name_of("path").alias("_present")).distinct()
    flagged = (
        chunks.join(names, chunks[name] == names["_present"], "left")
        .withColumn("written", F.col("_present").isNull())
        .withColumn(body, F.when(F.col("_present").isNull(), F.col(body)))
        .drop("_present")
    )
    return materialize(with_files_written(flagged, folder, name, body))
