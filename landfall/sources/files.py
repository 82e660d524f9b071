"""Text files of a landing folder: one row per line, codec chosen by extension.

Spark's text reader decompresses ``.gz``, ``.bz2``, ``.deflate`` and ``.zst``
files by extension. Zip archives are not a Hadoop codec, so they are read as
whole files and unpacked in a pandas function, one archive per task.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _base_of(path: str) -> str:
    """The folder part of a path or glob, before its first wildcard."""
    cut = min([i for i in (path.find(ch) for ch in "*?[{") if i >= 0] or [len(path)])
    head = path[:cut]
    return head if head.endswith("/") or cut == len(path) else head.rsplit("/", 1)[0] + "/"


def _decoded(uri: Column) -> Column:
    """A file's path as it is named; the metadata column has it as a URI, where a plus sign stands for itself."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def _zip_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = []
        for path, content in zip(pdf["path"], pdf["content"]):
            with zipfile.ZipFile(io.BytesIO(bytes(content))) as z:
                for info in z.infolist():
                    if info.is_dir():
                        continue
                    text = z.read(info).decode("utf-8", errors="replace")
                    lines = text.split("\n")
                    if lines and lines[-1] == "":
                        lines.pop()
                    out.extend((path, line) for line in lines)
        yield pd.DataFrame(out, columns=["file_path", "value"])


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of every file matching ``path`` (a folder or glob).

    ``source_file`` is the file's path relative to the folder part of ``path``
    and ``value`` the line without its LF; blank and repeated lines are kept
    and nothing is trimmed. A path that matches no file raises.
    """
    text = (
        spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path)
        .select(_decoded(F.col("_metadata.file_path")).alias("file_path"), "value")
        .where(~F.col("file_path").endswith(".zip"))
    )
    zips = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.zip").load(path)
        .select("path", "content")
        .mapInPandas(_zip_lines, T.StructType([
            T.StructField("file_path", T.StringType()), T.StructField("value", T.StringType())]))
    )
    base = _base_of(path if any(ch in path for ch in "*?[{") else path.rstrip("/") + "/")
    base_plain = base.replace("file://", "").replace("file:", "")
    both = text.unionByName(zips).withColumn("_plain", F.regexp_replace("file_path", r"^file:(//)?", ""))
    rel = F.when(
        F.col("_plain").startswith(base_plain), F.substring("_plain", len(base_plain) + 1, 1 << 30)
    ).otherwise(F.col("_plain"))
    return both.select(rel.alias("source_file"), "value")
