"""Reports on landed text files and on the sample output folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kvflow.operators import files
from kvflow.plans.log_reports import UTF8_HEX_GRAMMAR
from kvflow.sources import tables


def landing_file_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: lines, empty lines, line ends, BOM, validity, copies."""
    return files.landing_file_profile(tables.load(spark, tables_dir, tables.LANDING_FILES))


def sink_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file of the sample folder: kind, writer, chunk number, completeness."""
    return files.sink_file_audit(tables.load(spark, tables_dir, tables.SINK_FILES))


def load_sample_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sample folder's files as key/value records again."""
    return files.sample_file_records(tables.load(spark, tables_dir, tables.SINK_FILES))


def sink_chunk_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per writer of the sample folder: chunk numbers without a file."""
    return files.sink_chunk_gaps(tables.load(spark, tables_dir, tables.SINK_FILES))


# Reference SQL (DuckDB). Byte counts use the hex form of the content, one
# two-digit unit per byte followed by a space so matches stay byte-aligned.
SINK_FILE_AUDIT_SQL = r"""
WITH f AS (SELECT path, regexp_extract(path, '[^/]*$') AS name, content FROM sink_files),
k AS (SELECT *, CASE WHEN starts_with(name, '.') OR starts_with(name, '_') OR contains(path, '/_temporary/') THEN 'hidden'
                     WHEN regexp_full_match(name, '(.+)_([0-9]+)_sample\.csv') THEN 'sample' ELSE 'other' END AS kind,
             len(regexp_extract_all(regexp_replace(hex(content), '(..)', '\1 ', 'g'), '0A ')) AS n_lines
      FROM f)
SELECT path, name, kind,
       CASE WHEN kind = 'sample' THEN regexp_extract(name, '^(.+)_([0-9]+)_sample\.csv$', 1) END AS writer,
       CASE WHEN kind = 'sample' THEN CAST(regexp_extract(name, '^(.+)_([0-9]+)_sample\.csv$', 2) AS BIGINT) END AS chunk_no,
       CAST(n_lines AS BIGINT) AS n_lines,
       kind = 'sample' AND n_lines = 100 AND right(hex(content), 2) = '0A' AS complete
FROM k
"""

SINK_CHUNK_GAPS_SQL = r"""
WITH f AS (SELECT regexp_extract(path, '[^/]*$') AS name, path FROM sink_files),
s AS (SELECT DISTINCT regexp_extract(name, '^(.+)_([0-9]+)_sample\.csv$', 1) AS writer,
                      CAST(regexp_extract(name, '^(.+)_([0-9]+)_sample\.csv$', 2) AS BIGINT) AS n
      FROM f WHERE NOT (starts_with(name, '.') OR starts_with(name, '_') OR contains(path, '/_temporary/'))
               AND regexp_full_match(name, '(.+)_([0-9]+)_sample\.csv')),
m AS (SELECT writer, max(n) AS top FROM s GROUP BY writer),
a AS (SELECT writer, unnest(range(0, top)) AS missing_chunk_no FROM m)
SELECT writer, missing_chunk_no FROM a WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.writer = a.writer AND s.n = a.missing_chunk_no)
"""


# A line ends at 0D 0A, a lone 0D or a lone 0A; each is rewritten to an 'N '
# unit, one final line end is dropped, and the rest is split on 'N '.
LANDING_FILE_PROFILE_SQL = r"""
WITH u AS (SELECT path, content, regexp_replace(hex(content), '(..)', '\1 ', 'g') AS units FROM landing_files),
n AS (SELECT *, regexp_replace(regexp_replace(regexp_replace(units, '0D 0A ', 'N ', 'g'), '0D ', 'N ', 'g'), '0A ', 'N ', 'g') AS norm,
             len(regexp_extract_all(units, '0D 0A ')) AS n_crlf,
             len(regexp_extract_all(units, '0D ')) AS n_cr_all,
             len(regexp_extract_all(units, '0A ')) AS n_lf_all FROM u),
l AS (SELECT *, CASE WHEN octet_length(content) = 0 THEN [] ELSE string_split(regexp_replace(norm, 'N $', ''), 'N ') END AS lines
      FROM n)
SELECT path, CAST(len(lines) AS BIGINT) AS n_lines, CAST(len(list_filter(lines, lambda x: x = '')) AS BIGINT) AS n_empty_lines,
       CASE WHEN n_cr_all + n_lf_all - n_crlf = 0 THEN 'none'
            WHEN n_cr_all = 0 THEN 'lf'
            WHEN n_lf_all = n_crlf AND n_cr_all = n_crlf THEN 'crlf' ELSE 'mixed' END AS line_end,
       starts_with(hex(content), 'EFBBBF') AS has_bom,
       regexp_full_match(units, '""" + UTF8_HEX_GRAMMAR + r"""') AS utf8_ok,
       md5(content) AS content_md5,
       count(*) OVER (PARTITION BY md5(content)) AS n_same_content
FROM l
"""
