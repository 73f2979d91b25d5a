"""Batch jobs over spooled log lines and fault report texts.

Word counts use the single-space tokenizer (see ``tidewater.functions.text``);
all counting is a partial aggregation followed by one shuffle of the partial
counts. File-level jobs (rebuilding, writing and re-reading whole files) keep
each file in one task because a file is one unit of output.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.parsing import strip_ws
from tidewater.operators import log_entries, relational
from tidewater.session import read_table, run_folder
from tidewater.sources import files

# DuckDB form of the single-space tokenizer, for the equivalent SQL statements.
_SPACE_TOKENS_SQL = """CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
     ELSE string_split(rtrim(line, ' '), ' ') END"""


def batch_file_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts over all spooled lines, most frequent first, ties by word."""
    return relational.ordered_word_count(read_table(spark, data_dir, "spool_lines"), "line")


BATCH_FILE_WORD_COUNT_SQL = f"""
SELECT word, count(*) AS n FROM (SELECT unnest({_SPACE_TOKENS_SQL}) AS word FROM spool_lines)
GROUP BY word ORDER BY n DESC, word
"""


def word_count_weighted(spark: SparkSession, data_dir: str, weight: int = 2) -> DataFrame:
    """Word frequencies over all spooled lines times ``weight``, ordered by word."""
    return relational.weighted_word_count(read_table(spark, data_dir, "spool_lines"), "line", weight)


WORD_COUNT_WEIGHTED_SQL = f"""
SELECT word, count(*) * 2 AS n FROM (SELECT unnest({_SPACE_TOKENS_SQL}) AS word FROM spool_lines)
GROUP BY word ORDER BY word
"""


def word_count_text_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write word counts as text lines ``[word,n]`` and read the lines back."""
    target = posixpath.join(run_folder(spark, "word_count_text_export"), "word_counts")
    counts = relational.word_count(read_table(spark, data_dir, "spool_lines"), "line")
    files.write_text_lines(relational.pair_text_lines(counts, ["word", "n"]), target)
    return files.read_text(spark, target).withColumnRenamed("value", "line")


WORD_COUNT_TEXT_EXPORT_SQL = f"""
SELECT '[' || word || ',' || CAST(count(*) AS VARCHAR) || ']' AS line
FROM (SELECT unnest({_SPACE_TOKENS_SQL}) AS word FROM spool_lines) GROUP BY word
"""


def char_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every Unicode code point over all spooled lines."""
    return relational.char_frequency(read_table(spark, data_dir, "spool_lines"), "line")


CHAR_FREQUENCY_SQL = """
SELECT ch, count(*) AS n FROM (SELECT unnest(string_split(line, '')) AS ch FROM spool_lines)
WHERE ch <> '' GROUP BY ch
"""


def reports_mentioning_term(spark: SparkSession, data_dir: str, term: str = "leak") -> DataFrame:
    """Fault reports whose text contains ``term`` (case-sensitive literal)."""
    reports = read_table(spark, data_dir, "fault_reports")
    return reports.filter(F.col("report_text").contains(term)).select("report_id", "device_id", "reported_at")


REPORTS_MENTIONING_TERM_SQL = """
SELECT report_id, device_id, reported_at FROM fault_reports WHERE contains(report_text, 'leak')
"""


def file_text_concat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each spooled file's text rebuilt from its lines in line order."""
    lines = read_table(spark, data_dir, "spool_lines").select("file_path", "line_no", "line")
    per_file = lines.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("_lines"),
    )
    content = F.array_join(F.transform("_lines", lambda s: s["line"]), "\n")
    return per_file.select("file_path", "n_lines", content.alias("content")).withColumn(
        "n_chars", F.char_length("content").cast("bigint")
    )


FILE_TEXT_CONCAT_SQL = """
SELECT file_path, count(*) AS n_lines, string_agg(line, chr(10) ORDER BY line_no) AS content,
       length(string_agg(line, chr(10) ORDER BY line_no)) AS n_chars
FROM spool_lines GROUP BY file_path
"""


def write_files_by_name(lines: DataFrame, name: str, order: str, text: str, target: str) -> None:
    """Write one text file per ``name`` value with its lines in ``order``.

    The name becomes a partition folder (special characters escaped), each
    name is written by one task so it is one file, and only the names present
    are replaced.
    """
    (
        lines.select(name, order, text)
        .repartition(name)
        .sortWithinPartitions(name, order)
        .select(name, text)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(name)
        .text(target)
    )


def whole_file_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every spooled file under its own name, then read whole files back."""
    target = posixpath.join(run_folder(spark, "whole_file_roundtrip"), "files")
    lines = read_table(spark, data_dir, "spool_lines")
    write_files_by_name(lines, "file_path", "line_no", "line", target)
    return files.read_whole_text_by_name(spark, target, "file_path")


WHOLE_FILE_ROUNDTRIP_SQL = """
SELECT file_path, string_agg(line, chr(10) ORDER BY line_no) || chr(10) AS content
FROM spool_lines GROUP BY file_path
"""


def device_report_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device id as written, all its report ids sorted ascending."""
    reports = read_table(spark, data_dir, "fault_reports")
    return relational.collect_sorted_by_key(reports, "device_id", "report_id", "report_ids")


DEVICE_REPORT_IDS_SQL = """
SELECT device_id, list_sort(list(report_id)) AS report_ids, count(*) AS n FROM fault_reports GROUP BY device_id
"""


def report_category_folder(category: Column) -> Column:
    """Folder name of a report category: the trimmed digits, else ``unknown``."""
    trimmed = strip_ws(category)
    return F.when(trimmed.rlike("^[0-9]+$"), trimmed).otherwise(F.lit("unknown"))


def category_text_by_key_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write report texts into one folder per category and read the lines back.

    Only the category folders written are replaced.
    """
    target = posixpath.join(run_folder(spark, "category_text_by_key_write"), "reports_by_category")
    reports = read_table(spark, data_dir, "fault_reports").filter(F.col("report_text").isNotNull())
    keyed = reports.select(report_category_folder(F.col("category")).alias("category"), "report_text")
    files.write_text_by_key(keyed, "category", "report_text", target)
    back = spark.read.schema("value string, category string").text(target)
    return back.select("category", F.col("value").alias("report_text"))


CATEGORY_TEXT_BY_KEY_WRITE_SQL = """
SELECT CASE WHEN regexp_full_match(trim(category, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[0-9]+')
            THEN trim(category, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) ELSE 'unknown' END AS category,
       report_text
FROM fault_reports WHERE report_text IS NOT NULL
"""


LINES_PER_CHUNK = 10_000


def file_contents(lines: DataFrame) -> DataFrame:
    """One row per file: its time, number of lines and a 128-bit digest of the lines in order.

    Lines are numbered within chunks of ``LINES_PER_CHUNK`` line numbers, and the
    chunks are added up, so a very long file is spread over many tasks.
    """
    chunk = F.floor(F.col("line_no") / LINES_PER_CHUNK).alias("chunk")
    own = lines.where("file_path IS NOT NULL").select("file_path", chunk, "line_no", "line", "file_mtime")
    in_chunk = Window.partitionBy("file_path", "chunk").orderBy("line_no", "line")
    earlier = Window.partitionBy("file_path").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    place = F.row_number().over(in_chunk)
    chunks = own.groupBy("file_path", "chunk").agg(F.count("*").alias("n"))
    begins = chunks.select("file_path", "chunk", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("begin"))
    numbered = own.withColumn("place", place).join(begins, ["file_path", "chunk"]).withColumn("place", F.col("place") + F.col("begin"))
    digests = [F.sum(F.xxhash64(F.lit(seed), "place", F.col("line").isNull(), "line").cast("decimal(38,0)")).alias(name) for seed, name in enumerate("ab")]
    return numbered.groupBy("file_path").agg(F.min("file_mtime").alias("time"), F.count("*").alias("n_lines"), *digests)


def spool_duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spooled files with the same lines as an earlier file, and which one that is."""
    found = file_contents(read_table(spark, data_dir, "spool_lines"))
    folder = run_folder(spark, "spool_duplicate_files")
    found.write.parquet(posixpath.join(folder, "contents"))
    found = spark.read.parquet(posixpath.join(folder, "contents"))
    content = ["n_lines", "a", "b"]
    originals = found.groupBy(*content).agg(F.min(F.struct("time", "file_path")).alias("original"), F.count("*").alias("copies")).where("copies > 1")
    copies = found.join(originals, content).where("file_path <> original.file_path")
    return copies.select("file_path", F.col("original.file_path").alias("original_path"), "n_lines")


SPOOL_DUPLICATE_FILES_SQL = """
WITH f AS (
  SELECT file_path, min(file_mtime) AS time, count(*) AS n_lines, list(line ORDER BY line_no, line) AS content
  FROM spool_lines WHERE file_path IS NOT NULL GROUP BY 1
),
o AS (SELECT *, first_value(file_path) OVER (PARTITION BY content ORDER BY time NULLS FIRST, file_path) AS original_path FROM f)
SELECT file_path, original_path, n_lines FROM o WHERE file_path <> original_path
"""


def spool_log_entries(spark: SparkSession, data_dir: str, starts: Callable[[str], bool] = log_entries.not_indented) -> DataFrame:
    """Entries of the spooled files that span several lines, one row each."""
    return log_entries.log_entries(read_table(spark, data_dir, "spool_lines"), starts)


SPOOL_LOG_ENTRIES_SQL = """
WITH l AS (
  SELECT file_path, line_no, line, line_no = min(line_no) OVER (PARTITION BY file_path)
         OR NOT (line = '' OR starts_with(line, ' ') OR starts_with(line, chr(9))) AS starts
  FROM spool_lines
),
e AS (SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY file_path ORDER BY line_no) AS entry_no FROM l)
SELECT file_path, min(line_no) AS first_line_no, count(*) AS n_lines, string_agg(line, chr(10) ORDER BY line_no) AS entry
FROM e GROUP BY file_path, entry_no
"""
