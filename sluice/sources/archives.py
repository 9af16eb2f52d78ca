"""Zip archives → one row per line of every member file.

Only the archive paths are listed by Spark (the ``binaryFile`` source is asked
for ``path`` alone, so no bytes are loaded into rows); each task opens its
archives through Arrow's file systems and streams member lines out in bounded
Arrow batches.  An archive cannot be split, so parallelism comes from the
number of archives; rows can be repartitioned afterwards.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sluice.session import ship_package

LINE_SCHEMA = "archive string, member string, line string"
_ARROW = pa.schema([("archive", pa.string()), ("member", pa.string()), ("line", pa.string())])


def _open(path: str):
    fs, inner = pafs.FileSystem.from_uri(path if "://" in path else path.replace("file:", "file://", 1))
    return fs.open_input_file(inner)


def _member_lines(path: str, batch_rows: int) -> Iterator[pa.RecordBatch]:
    name = path.rstrip("/").rsplit("/", 1)[-1]
    buf = {"archive": [], "member": [], "line": []}
    with _open(path) as raw, zipfile.ZipFile(raw) as archive:
        for info in archive.infolist():
            if info.is_dir():
                continue
            with archive.open(info) as member:
                for text in io.TextIOWrapper(member, encoding="utf-8", newline=""):
                    buf["archive"].append(name)
                    buf["member"].append(info.filename)
                    buf["line"].append(text.rstrip("\r\n"))
                    if len(buf["line"]) >= batch_rows:
                        yield pa.RecordBatch.from_pydict(buf, schema=_ARROW)
                        buf = {"archive": [], "member": [], "line": []}
    if buf["line"]:
        yield pa.RecordBatch.from_pydict(buf, schema=_ARROW)


def read_zip_lines(spark: SparkSession, path: str, glob: str = "*.zip", batch_rows: int = 10_000) -> DataFrame:
    """(archive, member, line) for every line of every member of the archives under ``path``."""
    ship_package(spark)
    paths = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path).select("path")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for p in batch.column("path").to_pylist():
                yield from _member_lines(p, batch_rows)

    return paths.mapInArrow(run, LINE_SCHEMA)


def parse_delimited_lines(lines: DataFrame, schema: StructType, sep: str = ";") -> DataFrame:
    """Parse the ``line`` column with ``from_csv`` (JVM side) into the schema's columns, all kept."""
    parsed = F.from_csv(F.col("line"), schema.simpleString(), {"sep": sep, "quote": '"', "escape": '"',
                                                               "ignoreLeadingWhiteSpace": "false",
                                                               "ignoreTrailingWhiteSpace": "false"})
    others = [c for c in lines.columns if c != "line"]
    return lines.select(*others, parsed.alias("_r")).select(*others, "_r.*")
