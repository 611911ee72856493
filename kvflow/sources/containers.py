"""Many small texts in few large files, with an index by which each is read alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kvflow.session import materialize
from kvflow.sources.files import filesystem_of

CONTAINER_BYTES = 256 << 20


def pack_texts(texts: DataFrame, folder: str, order_cols, body: str = "body", container_bytes: int = CONTAINER_BYTES) -> DataFrame:
    """Write each row's `body`, plus a final line feed, into container files in `folder`.

    Returns the stored index: the other columns, and `container`, `start_byte` and
    `n_bytes`. A container holds about `container_bytes` of rows that follow each other
    in `order_cols`. Names are new in every attempt of a task, and the index lists
    only what finished, so a failed attempt leaves at most an unlisted file.
    """
    filesystem, base = filesystem_of(folder)
    filesystem.create_dir(base, recursive=True)
    texts = materialize(texts)
    total = texts.agg(F.sum(F.octet_length(body) + 1)).first()[0] or 0
    ranged = texts.repartitionByRange(max(1, total // container_bytes), *order_cols).sortWithinPartitions(*order_cols)
    index = texts.drop(body).withColumns({"container": F.lit(""), "start_byte": F.lit(0).cast("long"), "n_bytes": F.lit(0).cast("long")})

    def write(batches):
        import uuid

        import pyarrow as pa

        name, at, stream = f"samples-{uuid.uuid4().hex}.txt", 0, None
        for batch in batches:
            if stream is None:
                stream = filesystem_of(folder)[0].open_output_stream(f"{base}/{name}")
            starts, sizes = [], []
            for text in batch.column(body).to_pylist():
                data = ((text or "") + "\n").encode("utf-8")
                stream.write(data)
                starts.append(at)
                sizes.append(len(data))
                at += len(data)
            kept = batch.drop_columns([body])
            columns = [*kept.columns, pa.array([name] * len(batch)), pa.array(starts, pa.int64()), pa.array(sizes, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, [*kept.schema.names, "container", "start_byte", "n_bytes"])
        if stream is not None:
            stream.close()

    stored = f"{folder}/index"
    ranged.mapInArrow(write, index.schema).write.mode("overwrite").parquet(stored)
    return texts.sparkSession.read.schema(index.schema).parquet(stored)


def read_packed(index: DataFrame, folder: str) -> DataFrame:
    """`index` rows (any choice of them) with their bytes as `content`; nothing else in the containers is read."""
    schema = index.withColumn("content", F.lit(None).cast("binary")).schema

    def read(batches):
        import pyarrow as pa

        filesystem, base = filesystem_of(folder)
        for batch in batches:
            places = zip(*[batch.column(c).to_pylist() for c in ("container", "start_byte", "n_bytes")])
            files, found = {}, []
            for name, start, size in places:
                if name not in files:
                    files[name] = filesystem.open_input_file(f"{base}/{name}")
                found.append(files[name].read_at(size, start))
            for file in files.values():
                file.close()
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.binary())], [*batch.schema.names, "content"])

    return index.mapInArrow(read, schema)
