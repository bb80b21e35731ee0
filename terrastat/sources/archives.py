"""CSV members inside landed ZIP archives.

Spark's CSV reader cannot open ZIP files, so archives are read as binary
files and unpacked in Python workers with the standard library.  A task holds
one compressed archive; its members are decoded as streams and handed on in
batches of rows, whatever their size.  Only the requested members are decoded.
"""

from __future__ import annotations

import csv
import io
import zipfile
from collections.abc import Iterator, Sequence
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Rows decoded at a time.
BATCH_ROWS = 10_000


def _schema(columns: Sequence[str]) -> str:
    cols = ", ".join("`" + c.replace("`", "``") + "` string" for c in columns)
    return "archive string, member string, row_no int" + (", " + cols if cols else "")


def read_zip_csv(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    members: Sequence[str] | None = None,
    encoding: str = "utf-8-sig",
    glob: str = "*.zip",
    require_members: bool = False,
) -> DataFrame:
    """Rows of CSV members in the ZIP archives under ``path``.

    Returns ``archive, member, row_no`` (1 for the first data line) and the
    requested header ``columns`` as text, null where a member lacks the
    column.  ``members`` limits which members are read (all ``.csv``
    members by default); with ``require_members`` an archive that lacks one
    of them stops the job.
    """
    wanted = None if members is None else set(members)
    names = list(columns)
    out_cols = ["archive", "member", "row_no"] + names
    batch_rows = BATCH_ROWS

    def member_rows(archive: str, name: str, text: io.TextIOBase) -> Iterator[pd.DataFrame]:
        reader = csv.reader(text)
        pos = {h.strip(): i for i, h in enumerate(next(reader, []))}
        idx = [pos.get(c) for c in names]
        numbered = enumerate(reader, start=1)
        while lines := list(islice(numbered, batch_rows)):
            cells = [[archive, name, n] + [line[i] if i is not None and i < len(line) else None for i in idx] for n, line in lines]
            yield pd.DataFrame(cells, columns=out_cols)

    def members_of(archive: str, content: bytes) -> Iterator[pd.DataFrame]:
        csv.field_size_limit(2**31 - 1)
        with zipfile.ZipFile(io.BytesIO(content)) as zf:
            found = [i.filename for i in zf.infolist() if not i.is_dir()]
            lacking = (wanted or set()).difference(found)
            if require_members and lacking:
                raise ValueError(f"{archive} lacks {sorted(lacking)}")
            for name in found:
                if name in wanted if wanted is not None else name.lower().endswith(".csv"):
                    with zf.open(name) as member:
                        yield from member_rows(archive, name, io.TextIOWrapper(member, encoding=encoding, newline=""))

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for archive, content in zip(pdf["path"], pdf["content"]):
                yield from members_of(archive, bytes(content))

    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", True).load(path)
    return files.select("path", "content").mapInPandas(unpack, _schema(names))


def member_columns(spark: SparkSession, path: str, members: Sequence[str], glob: str = "*.zip") -> list[str]:
    """All column names in the headers of the given members, sorted."""
    wanted = set(members)

    def headers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for content in pdf["content"]:
                with zipfile.ZipFile(io.BytesIO(bytes(content))) as zf:
                    for name in wanted.intersection(zf.namelist()):
                        with zf.open(name) as member:
                            found = next(csv.reader(io.TextIOWrapper(member, encoding="utf-8-sig", newline="")), [])
                        yield pd.DataFrame({"name": [h.strip() for h in found]})

    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", True).load(path)
    return sorted(r.name for r in files.select("content").mapInPandas(headers, "name string").distinct().collect())


def found_members(rows: DataFrame) -> DataFrame:
    """Distinct ``archive, member`` pairs that were read."""
    return rows.select("archive", "member").distinct()


def missing_archive_members(rows: DataFrame, archives: DataFrame, members: Sequence[str]) -> DataFrame:
    """Expected ``(archive, member)`` pairs absent from what was read;
    ``archives`` lists the archives (column ``archive``)."""
    expected = F.explode(F.array(*[F.lit(m) for m in members])).alias("member")
    exp = archives.select("archive").distinct().select("archive", expected)
    return exp.join(found_members(rows), ["archive", "member"], "left_anti")
