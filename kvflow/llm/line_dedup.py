"""Site-relative boilerplate removal: drop lines that too many of a site's pages carry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kvflow.llm.common import stored

MAX_RATIO = 0.08  # just under a twelfth: a template line still counts where a site rotates a dozen layouts
MIN_PAGES = 5  # fewer may share a line because one quotes another


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.btrim(line, F.lit(" \t\r")))


def boilerplate_lines(
    pages: DataFrame, host: str, text: str, max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES
) -> DataFrame:
    """Per host with any, the keys of its boilerplate lines: `host, lines`.

    A line's ratio is the number of the host's pages that carry it, divided by
    the host's pages; boilerplate exceeds `max_ratio` and is on `min_pages`
    pages or more. Identical pages of a host count once, so that an article
    copied many times isn't taken for a template. Blank lines never count, nor
    do pages without a host. A host has at most (its mean lines a page) /
    `max_ratio` such lines, so each array is small.
    """
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(" \t\r")) != "")
    # The null beside the lines of each page counts the host's pages.
    keys = F.array_distinct(F.concat(F.transform(lines, _line_key), F.array(F.lit(None).cast("long"))))
    found = (
        pages.where(F.col(host).isNotNull() & F.col(text).isNotNull())
        .select(F.col(host).alias("host"), F.xxhash64(text).alias("page"), F.explode(keys).alias("line"))
        .distinct()
    )
    counts = found.groupBy("host", "line").agg(F.count(F.lit(1)).alias("n"))
    counts = stored(counts.where(F.col("line").isNull() | (F.col("n") >= min_pages)), "host-lines")
    totals = counts.where(F.col("line").isNull()).select("host", F.col("n").alias("pages"))
    return (
        counts.where(F.col("line").isNotNull())
        .join(totals, "host")
        .where(F.col("n") > max_ratio * F.col("pages"))
        .groupBy("host")
        .agg(F.sort_array(F.collect_list("line")).alias("lines"))
    )


def drop_boilerplate(
    pages: DataFrame,
    host: str = "source",
    text: str = "text",
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Every page with its boilerplate lines cut out of `text`, and the new
    columns `n_lines` (lines that aren't blank, before) and `n_dropped`.

    Pages keep their other columns and their number; a page may end up with
    an empty text. A null text stays null and has 0 lines; a page without a
    host stays as it is. Columns named `n_lines` or `n_dropped` are replaced.
    """
    known = stored(boilerplate_lines(pages, host, text, max_ratio, min_pages), "boilerplate")
    kept_columns = [c for c in pages.columns if c.lower() not in ("n_lines", "n_dropped")]
    rows = pages.select(F.struct(*kept_columns).alias("row"), F.split(text, "\n").alias("all"))
    known = known.select(F.col("host").alias("known_host"), "lines")
    rows = rows.join(known, F.col(f"row.`{host}`") == F.col("known_host"), "left")
    kept = F.when(F.col("lines").isNull(), F.col("all")).otherwise(
        F.filter("all", lambda x: ~F.array_contains("lines", _line_key(x)))
    )
    rows = rows.select("row", "all", kept.alias("kept"))
    n_lines = F.coalesce(F.size(F.filter("all", lambda x: F.btrim(x, F.lit(" \t\r")) != "")), F.lit(0))
    dropped = F.coalesce(F.size("all") - F.size("kept"), F.lit(0))
    cleaned = F.array_join("kept", "\n")
    return rows.select(
        *[(cleaned if c == text else F.col(f"row.`{c}`")).alias(c) for c in kept_columns],
        F.when(F.col("all").isNull(), 0).otherwise(n_lines).alias("n_lines"),
        F.when(F.col("all").isNull(), 0).otherwise(dropped).alias("n_dropped"),
    )
