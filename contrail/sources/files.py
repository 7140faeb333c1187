"""Review files: pipe-delimited UTF-8 text with a header line."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions.wire import utf8_text
from contrail.schemas import RAW_FIELDS

# How review files are written: '|' between cells, cells holding a pipe, quote or line
# break enclosed in double quotes with inner quotes doubled, null and '' as an empty cell.
CSV_OPTIONS = {
    "sep": "|",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
}


# The rest of a quoted cell, up to the quote that closes it; doubled quotes are part of the cell.
_CLOSING = re.compile(r'[^"]*+(?:""[^"]*+)*+"')


def _ends_in_cell(line: str, inside: bool) -> bool:
    """Whether the line break after ``line`` belongs to a quoted cell; ``inside`` tells it of the break before."""
    at = 0
    while True:
        if not inside:
            if not line.startswith('"', at):
                at = line.find('|"', at) + 1
                if not at:
                    return False
            at += 1
        closed = _CLOSING.match(line, at)
        if not closed:
            return True
        at = line.find("|", closed.end()) + 1
        if not at:
            return False
        inside = False


def _block_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per block of a file, whether it ends in a cell if it starts outside one and if it starts in one, and whether a record
    ends in it in the second case. Lines without quotes change none of these."""
    ends = {}
    for batch in batches:
        for file, block, line in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            outside, inside, closes = ends.get((file, block), (False, True, False))
            inside = _ends_in_cell(line, inside)
            ends[file, block] = _ends_in_cell(line, outside), inside, closes or not inside
    rows = [(*block, *end) for block, end in ends.items()]
    yield pa.RecordBatch.from_pylist([dict(zip(("file", "block", "outside", "inside", "closes"), row, strict=True)) for row in rows], _BLOCK_ENDS)


_BLOCK_ENDS = pa.schema([("file", pa.int64()), ("block", pa.int64()), ("outside", pa.bool_()), ("inside", pa.bool_()), ("closes", pa.bool_())])
_RECORDS = pa.schema([("file", pa.int64()), ("begun", pa.int64()), ("block", pa.int64()), ("record", pa.string())])


def _open_records(ends: list) -> dict[int, tuple[list[int], list[int | None]]]:
    """Per file, blocks in order and, for each, the block where the record that is open at its end began (None: none is)."""
    files = {}
    for file, block, outside, inside, closes in sorted(ends):
        blocks, begun = files.setdefault(file, ([], []))
        before = begun[-1] if begun else None
        still_open = outside if before is None else inside
        blocks.append(block)
        begun.append(None if not still_open else block if before is None or closes else before)
    return files


def _records(open_records: dict[int, tuple[list[int], list[int | None]]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Joins the lines of each record. Parts of a record that goes over the end of a block carry the block where it began."""
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, begun, lines, header = None, None, [], False
        for batch in batches:
            out = []
            for file, block, line in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if (file, block) != current:
                    if lines:
                        out.append((current[0], current[1] if begun is None else begun, current[1], "\n".join(lines)))
                    current, lines, header = (file, block), [], block == 0
                    blocks, opened = open_records.get(file, ((), ()))
                    earlier = bisect_left(blocks, block)
                    begun = opened[earlier - 1] if earlier else None
                    inside = begun is not None
                lines.append(line)
                if '"' in line:
                    inside = _ends_in_cell(line, inside)
                if not inside:
                    if begun is not None or line not in ("", "\r") or len(lines) > 1:
                        if not header:
                            out.append((file, begun, block, line if len(lines) == 1 else "\n".join(lines)))
                        header = False
                    begun, lines = None, []
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out, strict=True) if out else [()] * 4, _RECORDS, strict=True)], schema=_RECORDS)
        if lines:
            out = (current[0], current[1] if begun is None else begun, current[1], "\n".join(lines))
            yield pa.RecordBatch.from_arrays([pa.array([c], f.type) for c, f in zip(out, _RECORDS, strict=True)], schema=_RECORDS)
    return join


def read_reviews_csv(spark: SparkSession, path: str) -> DataFrame:
    """The six raw columns, picked by header name, all as text exactly as written. Empty
    cells, quoted or not, are NULL.

    Cells may hold line breaks, so a line need not be a record. Large files are still read in blocks by many tasks: a first
    pass over the lines with quotes finds which blocks start within a cell, and records that go over the end of a block
    are put together from their parts.
    """
    names = (spark.read.options(**CSV_OPTIONS).option("multiLine", "true")
             .option("inferSchema", "false").option("mode", "PERMISSIVE").csv(path)).columns
    missing = [c for c in RAW_FIELDS if c not in names]
    if missing:
        raise ValueError(f"review file lacks columns {missing}")
    text = spark.read.option("lineSep", "\n").text(path)
    lines = text.select(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), utf8_text("value").alias("line"))
    ends = lines.where(F.contains("line", F.lit('"'))).mapInArrow(_block_ends, "file long, block long, outside boolean, inside boolean, closes boolean")
    open_records = _open_records([tuple(r) for r in ends.collect()])
    joined = lines.mapInArrow(_records(open_records), "file long, begun long, block long, record string")
    records = joined.where("begun IS NULL").select("record")
    if any(block is not None for _, begun in open_records.values() for block in begun):
        parts = joined.where("begun IS NOT NULL").groupBy("file", "begun").agg(F.sort_array(F.collect_list(F.struct("block", "record"))).alias("parts"))
        records = records.unionAll(parts.select(F.array_join("parts.record", "\n")))
    first = text.first()
    if first and first.value.endswith("\r"):
        records = records.select(F.regexp_replace("record", r"\r\z", "").alias("record"))
    options = {**CSV_OPTIONS, "header": "false", "multiLine": "true", "lineSep": "\n"}
    cells = records.select(F.from_csv("record", ", ".join(f"_{i} string" for i in range(len(names))), options).alias("cells"))
    return cells.select(*[F.nullif(F.col(f"cells._{names.index(c)}"), F.lit("")).alias(c) for c in RAW_FIELDS])


def write_reviews_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write reviews as a pipe-delimited file set. One file, when asked, is written by one task, which reads the rows where
    they are instead of a larger shuffled copy."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**CSV_OPTIONS).option("quoteAll", "false").csv(path)
