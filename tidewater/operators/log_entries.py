"""Log entries of several lines, put together by a rule that the caller may choose."""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

#: Lines of a file that one call of the table function reads; longer files are read in stretches.
STRETCH = 100_000


def not_indented(line: str) -> bool:
    """The usual rule: an empty line, or one that begins with a space or tab, continues the entry above."""
    return line[:1] not in ("", " ", "\t")


def entry_reader(starts: Callable[[str], bool]):
    """A table function that reads the lines of one stretch in order and gives back its entries.

    Lines before the first that starts an entry come back as a piece that
    ``goes_on`` from the stretch before.
    """

    class EntryReader:
        def __init__(self) -> None:
            self.place: tuple | None = None
            self.lines: list[str] = []

        def eval(self, row: Row) -> Iterator[tuple]:
            line = row["line"] or ""
            begins = starts(line)
            if begins and self.lines:
                yield self.entry()
            if begins or not self.lines:
                self.place, self.lines = (row["file_path"], row["stretch"], row["line_no"], not begins), []
            self.lines.append(line)

        def terminate(self) -> Iterator[tuple]:
            if self.lines:
                yield self.entry()

        def entry(self) -> tuple:
            return *self.place, len(self.lines), "\n".join(self.lines)

    return F.udtf(EntryReader, returnType="file_path string, stretch int, line_no int, goes_on boolean, n_lines bigint, text string")


def log_entries(lines: DataFrame, starts: Callable[[str], bool] = not_indented) -> DataFrame:
    """``(file_path, first_line_no, n_lines, entry)`` of ``(file_path, line_no, line)``.

    ``starts`` says of a line whether an entry begins with it; the first line of a
    file always begins one. Lines stay as they are, joined by line feeds; null
    lines count as empty. Gaps in ``line_no`` don't matter. An empty table gives
    an empty result.
    """
    spark = lines.sparkSession
    spark.udtf.register("read_log_entries", entry_reader(starts))
    stretches = lines.select("file_path", F.floor(F.col("line_no") / STRETCH).cast("int").alias("stretch"), "line_no", "line")
    pieces = spark.sql(
        "SELECT * FROM read_log_entries(TABLE(SELECT * FROM {lines}) PARTITION BY (file_path, stretch) ORDER BY line_no)",
        lines=stretches,
    )
    # A piece that goes on belongs to the last entry that began in an earlier stretch, or to the file's first line.
    began = F.max(F.when(~F.col("goes_on"), F.col("line_no")))
    ends = pieces.groupBy("file_path", "stretch").agg(began.alias("began"), F.min("line_no").alias("first"))
    earlier = Window.partitionBy("file_path").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.select("file_path", "stretch", F.coalesce(F.max("began").over(earlier), F.min("first").over(earlier)).alias("above"))
    whole = pieces.join(ends, ["file_path", "stretch"])
    first = F.when(F.col("goes_on"), F.coalesce("above", "line_no")).otherwise(F.col("line_no"))
    texts = F.transform(F.array_sort(F.collect_list(F.struct("stretch", "text"))), lambda piece: piece.text)
    return whole.groupBy("file_path", first.alias("first_line_no")).agg(F.sum("n_lines").alias("n_lines"), F.array_join(texts, "\n").alias("entry"))
