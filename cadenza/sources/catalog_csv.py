"""Reading the track catalog from headed CSV files.

Titles may hold commas, line breaks and doubled quotes, so a file can't be cut
at every line break.  But between two quotes everything belongs to a cell, and
a doubled quote only ends one such part to begin the next.  So each file's text
is split at its quotes, commas and line breaks in every second part are masked,
and those that are left separate cells and records.  Files are parsed side by
side, and records are numbered over all of them in file order.

A backslash is an ordinary character, and an empty cell is NULL; the text
``NA`` stays text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.operators.catalog import CatalogSchemaError

REQUIRED = ("id", "name", "artists")
#: Begins the names of masked characters; it masks itself, so it may also occur in a file.
MASK = "\x01"
MASKED = {",": f"{MASK}c", "\n": f"{MASK}n"}


def _records(content: Column) -> Column:
    """The lines of a file without breaks inside quotes, the header first."""

    def part(text: Column, i: Column) -> Column:
        plain = F.replace(text, F.lit(MASK), F.lit(f"{MASK}m"))
        quoted = plain
        for character, name in MASKED.items():
            quoted = F.replace(quoted, F.lit(character), F.lit(name))
        return F.when(i % 2 == 1, quoted).otherwise(plain)

    masked = F.array_join(F.transform(F.split(content, '"', -1), part), '"')
    return F.split(F.regexp_replace(masked, r"\n\z", ""), "\n", -1)


def _cells(record: Column) -> Column:
    """The texts of a record's cells; empty ones are NULL."""

    def text(cell: Column) -> Column:
        inside = F.replace(F.substring(cell, F.lit(2), F.char_length(cell) - 2), F.lit('""'), F.lit('"'))
        plain = F.when(cell.startswith('"'), inside).otherwise(cell)
        for character, name in MASKED.items():
            plain = F.replace(plain, F.lit(name), F.lit(character))
        return F.nullif(F.replace(plain, F.lit(f"{MASK}m"), F.lit(MASK)), F.lit(""))

    return F.transform(F.split(record, ",", -1), text)


def parse_catalog_files(files: DataFrame) -> DataFrame:
    """The records of ``files`` (``file_pos``, ``content``): src_pos, id, name, artist, album, genre, popularity.

    ``src_pos`` counts records from 0 by file and place in the file.  Cells are
    found by the names in their file's header.  Raises ``CatalogSchemaError``
    if a header lacks ``id``, ``name`` or ``artists``; ``album`` and ``genre``
    are '' where it lacks these.
    """
    header = _cells(F.get(_records(F.substring_index("content", "\n", 1)), 0))
    lacking = F.array_except(F.array(*map(F.lit, REQUIRED)), header)
    bad = files.where(F.size(lacking) > 0).select("file_pos", lacking.alias("lacking")).orderBy("file_pos").first()
    if bad:
        raise CatalogSchemaError(f"catalog file {bad['file_pos']} lacks required column(s): {', '.join(bad['lacking'])}")
    lines = files.select("file_pos", header.alias("header"), F.posexplode(_records(F.col("content"))).alias("line_no", "line")).where("line_no > 0")
    # One row per file, however many records there are.
    sizes = files.select("file_pos", (F.size(_records(F.col("content"))) - 1).alias("n"))
    before = F.sum("n").over(Window.orderBy("file_pos").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("file_pos", F.coalesce(before, F.lit(0)).alias("before"))
    cells = lines.join(offsets, "file_pos").select((F.col("before") + F.col("line_no") - 1).alias("src_pos"), "header", _cells(F.col("line")).alias("cells"))

    def cell(name: str, absent: str | None = None) -> Column:
        place = F.array_position("header", name).cast("int")
        return F.when(place > 0, F.get("cells", place - 1)).otherwise(F.lit(absent))

    return cells.select(
        "src_pos", cell("id").alias("id"), cell("name").alias("name"), cell("artists").alias("artist"),
        cell("album", "").alias("album"), cell("genre", "").alias("genre"), cell("popularity").try_cast("double").alias("popularity"),
    )


def read_catalog_csv(spark: SparkSession, path: str) -> DataFrame:
    """The records of all CSV files at a path, in the order of the files' names; columns as in ``parse_catalog_files``."""
    texts = spark.read.text(path, wholetext=True).select(F.col("_metadata.file_path").alias("file_pos"), F.col("value").alias("content"))
    return parse_catalog_files(texts)
