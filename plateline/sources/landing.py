"""Landed CSV exports: their lines, headers, cells and typed fields.

A landed file is one game export: a header line, then one pitch per line. Its
header decides which name each cell binds to, and headers drift between
export versions (reordered, missing or extra columns), so binding is by name,
per file. The functions here work on a DataFrame of lines
(file columns..., line_no, line) however it was read: from a table of lines,
or from files streamed in by `read_landing_stream`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plateline import config
from plateline.functions.cells import bind_cells, split_cells, split_header, typed_value


def dedupe_lines(lines: DataFrame, file_col: str = "file_id") -> DataFrame:
    """One row per (file, line_no): a line position holds one line.

    Lines are hash-partitioned by file first; the de-duplication and the join of
    lines to their file's header then reuse that partitioning, so parsing runs in
    parallel however few input splits there are, with no further exchange.
    """
    return lines.repartition(file_col).dropDuplicates([file_col, "line_no"])


def headers(lines: DataFrame, file_col: str = "file_id") -> DataFrame:
    """Header names of each file: file_col, header (array<string>) from line 0."""
    return lines.where(F.col("line_no") == 0).select(file_col, split_header(F.col("line")).alias("header"))


def header_positions(lines: DataFrame, file_col: str = "file_id") -> DataFrame:
    """One row per file and header position (1-based): file_col, position, column_name."""
    h = headers(lines, file_col)
    return h.select(file_col, F.posexplode("header").alias("_pos", "column_name")).select(
        file_col, (F.col("_pos") + 1).cast("int").alias("position"), "column_name")


def data_lines(lines: DataFrame, file_col: str = "file_id",
               fields: Sequence[tuple[str, str, str]] = config.TYPED_FIELDS) -> DataFrame:
    """Data lines joined to their file's header: adds header, cells, data (map) and positions.

    The header side has one row per file; the join co-partitions both sides on
    the file, so a file's lines meet its header in one task. `positions` holds,
    per typed field, its 1-based column in this file's header (0 when absent).
    """
    names = F.array(*[F.lit(csv_name) for csv_name, _, _ in fields])
    h = headers(lines, file_col).withColumn(
        "positions", F.transform(names, lambda n: F.array_position(F.col("header"), n)))
    body = lines.where(F.col("line_no") >= 1).withColumn("cells", split_cells(F.col("line")))
    return body.join(h, file_col, "inner").withColumn("data", bind_cells(F.col("header"), F.col("cells")))


def cast_map_by_position(df: DataFrame, keep: Sequence = (), data_col: str = "data",
                         fields: Sequence[tuple[str, str, str]] = config.TYPED_FIELDS) -> DataFrame:
    """Typed fields of each record map, in silver order after `keep`, read by position in the map's key order.

    A record map keeps its file's header order, and files share a few header versions. So the
    fields are looked for once per version, not once per record: few rows, joined by broadcast.
    """
    names = F.array(*[F.lit(csv) for csv, _, _ in fields])
    keys, values = F.map_keys(F.col(data_col)), F.map_values(F.col(data_col))
    versions = df.select(keys.alias("_keys")).distinct().withColumn(
        "_pos", F.transform(names, lambda n: F.array_position("_keys", n).cast("int")))
    placed = F.transform("_pos", lambda pos: F.when(pos > 0, F.get(values, pos - 1)))
    cells = df.withColumn("_keys", keys).join(F.broadcast(versions), "_keys", "left").select(
        *keep, F.transform(placed, lambda cell: F.nullif(cell, F.lit(""))).alias("_cells"))
    return cells.select(*cells.columns[:-1], *[typed_value(F.col("_cells")[k], t).alias(name)
                                               for k, (_, name, t) in enumerate(fields)])


def cell_of(cells: Column, positions: Column, k: int) -> Column:
    """The k-th typed field's cell (0-based k) through the file's header positions; empty is null."""
    pos = positions[k]
    return F.when(pos > 0, F.nullif(F.try_element_at(cells, pos.cast("int")), F.lit("")))


def cast_cells(df: DataFrame, keep: Sequence = (),
               fields: Sequence[tuple[str, str, str]] = config.TYPED_FIELDS,
               cells_col: str = "cells", positions_col: str = "positions") -> DataFrame:
    """Typed fields of each line's cells, in silver order after `keep`, read by header position.

    Cells are pulled out in one projection and cast in the next, which keeps each
    generated method small enough for whole-stage code generation.
    """
    cells, pos = F.col(cells_col), F.col(positions_col)
    keep_cols = [F.col(c) if isinstance(c, str) else c for c in keep]
    raw = df.select(*keep_cols, *[cell_of(cells, pos, k).alias(f"_cell{k}") for k in range(len(fields))])
    kept = [c for c in raw.columns if not c.startswith("_cell")]
    return raw.select(*kept, *[typed_value(F.col(f"_cell{k}"), t).alias(name)
                               for k, (_, name, t) in enumerate(fields)])


def read_landing_stream(spark: SparkSession, landing_dir: str, glob: str = "*.csv",
                        max_files_per_trigger: int | None = None, max_file_age: str = "36500d") -> DataFrame:
    """Stream each new file under `landing_dir` once, as (file lineage, lines).

    A file arrives whole as one row (each file is one game export, bounded in size),
    so its line numbers and its own header come with it without a shuffle. The file
    source's checkpoint remembers which files were read; a file edited in place is
    not read again. Files older than `max_file_age`, counted back from the newest one read,
    are skipped and forgotten: the default reads every file however late it lands. The
    checkpoint then names all files ever read, so landed files should move to an archive
    in time; a shorter age bounds the list where nothing arrives later than that.
    """
    reader = (spark.readStream.format("text")
              .option("wholetext", "true")
              .option("recursiveFileLookup", "true")
              .option("maxFileAge", max_file_age)
              .option("pathGlobFilter", glob))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    files = reader.load(landing_dir)
    return files.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_size").alias("file_size"),
        F.col("_metadata.file_modification_time").alias("file_modification_time"),
        F.col("value").alias("text"))


def explode_lines(files: DataFrame, file_cols: Sequence[str]) -> DataFrame:
    """Split each file's text into (file_cols..., line_no, line); the final line feed ends the last line."""
    parts = F.split(F.col("text"), "\n", -1)
    lines = F.when(F.col("text").endswith("\n"), F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)
    return files.select(*file_cols, F.posexplode(lines).alias("line_no", "line"))


def file_records(files: DataFrame, file_cols: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Bronze records and headers of whole files, with no join: (records, headers).

    records: file_cols..., line_no, cells (count), header_cells, data (map).
    headers: file_cols..., header (array<string>).
    """
    parts = F.split(F.col("text"), "\n", -1)
    lines = F.when(F.col("text").endswith("\n"), F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)
    with_header = files.select(*file_cols, lines.alias("_lines")).withColumn(
        "header", split_header(F.element_at("_lines", 1)))
    hdr = with_header.select(*file_cols, "header")
    body = with_header.select(*file_cols, "header", F.posexplode("_lines").alias("line_no", "line"))
    body = body.where(F.col("line_no") >= 1).withColumn("_cells", split_cells(F.col("line")))
    records = body.select(
        *file_cols, F.col("line_no").cast("int").alias("line_no"),
        F.size("_cells").cast("int").alias("cells"),
        F.size("header").cast("int").alias("header_cells"),
        bind_cells(F.col("header"), F.col("_cells")).alias("data"))
    return records, hdr
