"""FASTA-style sequence files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rawtally.operators.asof import carry_forward


def is_fasta_header(line="line"):
    line = F.col(line) if isinstance(line, str) else line
    return line.startswith(">")


def header_record_id(line="line"):
    """The first white-space-delimited token of a header line, without '>'."""
    line = F.col(line) if isinstance(line, str) else line
    return F.regexp_extract(line, r"\A>(\S*)", 1)


def sequence_lines(lines: DataFrame) -> DataFrame:
    """All lines that are not headers, pooled over every record and file."""
    return lines.where(~is_fasta_header("line"))


def with_records(lines: DataFrame, *columns: Column | str) -> DataFrame:
    """`path, offset, record_id` and the given columns of each sequence line.

    `record_id` comes from the nearest header line at a smaller offset in
    the same path, or is NULL before a file's first header.  Blank lines
    are kept.  Only the given columns are shuffled, so counts of a line should
    be given as such, not the line.
    """
    header = F.when(is_fasta_header("line"), header_record_id("line")).alias("_header")
    tagged = carry_forward(lines.select("path", "offset", header, *columns), "path", "offset", "_header", "record_id")
    return tagged.where(F.col("_header").isNull()).drop("_header")


def read_sequences(lines: DataFrame) -> DataFrame:
    """Sequence lines tagged with the record they belong to (see `with_records`)."""
    return with_records(lines, "line").select("path", "offset", "record_id", "line")


def fasta_records(lines: DataFrame) -> DataFrame:
    """One row per header line: `path, offset, record_id`."""
    return lines.where(is_fasta_header("line")).select("path", "offset", header_record_id("line").alias("record_id"))
