"""Column expressions on text that several corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Space, tab, line feed, vertical tab, form feed and carriage return.
ASCII_SPACE = " \t\n\x0b\x0c\r"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of a corpus folder."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def text_of(column: str | Column) -> Column:
    """A text column with null read as the empty text."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def ascii_case_key(text: Column) -> Column:
    """A string equal for two texts exactly if they differ at most in the case of A-Z.

    ``lower`` alone would also fold letters such as É, and ``translate`` is slow, so the
    text's UTF-8 bytes are lower-cased as Latin-1 characters.  Of those, ``lower`` changes
    A-Z and some lead bytes; the number of bytes that follow still tells these apart.
    White space and line feeds stay what they are.
    """
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.lower(F.decode(text.cast("binary"), "ISO-8859-1")))


def word_hashes(text: Column) -> Column:
    """64-bit hashes of a text's words in order, without regard to case and punctuation marks.

    Words end at ASCII white space.  Replacing single characters is several times faster
    than a pattern.
    """
    plain = F.lower(text)
    for space in ASCII_SPACE[1:]:
        plain = F.replace(plain, F.lit(space), F.lit(" "))
    for mark in ".,;:!?":
        plain = F.replace(plain, F.lit(mark), F.lit(""))
    hashes = F.transform(F.split(plain, " "), lambda word: F.xxhash64(word))
    return F.array_remove(hashes, F.xxhash64(F.lit("")))
