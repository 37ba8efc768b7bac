"""Parallel scan of the text members of ZIP archives.

An archive cannot be split, so parallelism comes from the number of archives: the
archive rows (``path``, ``content``) stay in the partitions the file scan made, and
each task inflates its own archives with ``mapInArrow``. Nothing passes through the
Spark driver. A member's lines are only emitted after the whole archive read cleanly, so
a truncated archive yields a problem row and no lines. Members that inflate to more than
``HELD_BYTES`` are not kept for that: they are inflated once to check them and again,
piece by piece, to give their lines, so memory does not grow with a member's size.

The function shipped to the Python workers is built inside ``zip_lines`` and uses
only the standard library and PyArrow, so workers need not import this package.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.schemas import DATA_MEMBER_PREFIX, LEGACY_CHARSET

# Rows of the scan: one per text line (kind 'line') and one per archive (kind
# 'archive', with ``problem`` NULL when the archive is readable and has data members).
SCAN_COLUMNS = "path string, kind string, member string, line_no int, value string, problem string"

# Archive-level problems.
NOT_ZIP = "not_zip"
NO_DATA_MEMBER = "no_data_member"

# Inflated bytes of one archive kept while the rest of it is checked, and bytes turned into
# lines at a time.
HELD_BYTES = 64 << 20
PIECE_BYTES = 4 << 20


def _scanner(prefix: str, charset: str, batch_lines: int, keep: list[str], members_rule: str,
             lone_cr: bool, held_bytes: int = HELD_BYTES, piece_bytes: int = PIECE_BYTES):
    not_zip, no_data_member = NOT_ZIP, NO_DATA_MEMBER

    def scan(batches):
        import codecs
        import io
        import lzma
        import re
        import struct
        import zipfile
        import zlib

        import numpy as np
        import pyarrow as pa

        # what reading a damaged, encrypted or unsupported archive raises; anything else,
        # such as running out of memory, fails the task
        unreadable = (zipfile.BadZipFile, zlib.error, lzma.LZMAError, EOFError,
                      NotImplementedError, OSError, RuntimeError, ValueError, struct.error)

        line_end = re.compile(r"\r\n|\r|\n" if lone_cr else r"\r?\n")
        names = ["path", "kind", "member", "line_no", "value", "problem"] + keep

        def archive_rows(batch, idx, paths, problems):
            take = pa.array(idx, type=pa.int64())
            n = len(idx)
            return pa.RecordBatch.from_arrays(
                [pa.array(paths, pa.string()), pa.array(["archive"] * n, pa.string()),
                 pa.nulls(n, pa.string()), pa.nulls(n, pa.int32()), pa.nulls(n, pa.string()),
                 pa.array(problems, pa.string())] + [batch.column(k).take(take) for k in keep],
                names=names,
            )

        def line_rows(batch, i, path, member, lines, first):
            n = len(lines)
            take = pa.array(np.full(n, i, dtype=np.int64))
            return pa.RecordBatch.from_arrays(
                [pa.array([path] * n, pa.string()), pa.array(["line"] * n, pa.string()),
                 pa.array([member] * n, pa.string()),
                 pa.array(np.arange(first, first + n, dtype=np.int32)),
                 pa.array(lines, pa.string()), pa.nulls(n, pa.string())]
                + [batch.column(k).take(take) for k in keep],
                names=names,
            )

        def pieces(z, info, raw):
            """A member's bytes piece by piece, from memory if they were kept."""
            with io.BytesIO(raw) if raw is not None else z.open(info) as member:
                while piece := member.read(piece_bytes):
                    yield piece

        def line_lists(parts):
            """The lines of a member, a list for each piece."""
            decoder, rest = codecs.getincrementaldecoder(charset)(errors="replace"), ""
            for part in parts:
                text = rest + decoder.decode(part)
                # a CR at the end may belong to the LF that starts the next piece
                end = len(text) - text.endswith("\r")
                lines = line_end.split(text[:end])
                rest = lines.pop() + text[end:]
                yield lines
            lines = line_end.split(rest + decoder.decode(b"", True))
            yield lines[:-1] if lines[-1] == "" else lines

        for batch in batches:
            paths = batch.column("path").to_pylist()
            contents = batch.column("content")
            status_idx, status_paths, status_problems = [], [], []
            for i, path in enumerate(paths):
                members, problem, archive, room = [], None, None, held_bytes
                try:
                    archive = zipfile.ZipFile(pa.BufferReader(contents[i].as_buffer() or b""))
                    for info in archive.infolist():
                        name = info.filename
                        if info.is_dir() or "/" in name or not name.startswith(prefix):
                            continue
                        raw = archive.read(info) if info.file_size <= room else None
                        if raw is None:
                            for _ in pieces(archive, info, None):
                                pass
                        else:
                            room -= len(raw)
                        members.append((info, raw))
                except unreadable:
                    problem = not_zip
                    members = []
                if problem is None and not members:
                    problem = no_data_member
                if members_rule == "last":
                    members = members[-1:]
                status_idx.append(i)
                status_paths.append(path)
                status_problems.append(problem)
                for info, raw in members:
                    first = 1
                    for lines in line_lists(pieces(archive, info, raw)):
                        for start in range(0, len(lines), batch_lines):
                            part = lines[start:start + batch_lines]
                            yield line_rows(batch, i, path, info.filename, part, first)
                            first += len(part)
            if status_idx:
                yield archive_rows(batch, status_idx, status_paths, status_problems)

    return scan


def zip_lines(archives: DataFrame, prefix: str = DATA_MEMBER_PREFIX,
              charset: str = LEGACY_CHARSET, batch_lines: int = 65536,
              keep=(), min_partitions: int | None = None, members: str = "all",
              on_error: str = "report", lone_cr: bool = True) -> DataFrame:
    """Every line of every top-level member named ``prefix*``, and one status row per
    archive.

    Input: a DataFrame with ``path`` and ``content`` (ZIP bytes), such as the archive
    listing table or ``spark.read.format("binaryFile")``, batch or streaming. Line rows
    (kind ``line``) carry ``member``, ``line_no`` (from 1 within the member) and
    ``value`` (decoded; lines end at LF, CRLF or, unless ``lone_cr`` is off, CR; the ending is dropped).
    Archive rows (kind ``archive``) carry ``problem``: NULL, ``not_zip`` or
    ``no_data_member``. Columns named in ``keep`` are copied from the archive row.

    ``members="last"`` keeps only the last matching member in archive order (the
    rule of loaders that extracted every match onto one file).

    ``on_error="raise"`` fails the job at the first archive that is not a ZIP or has no
    data member, naming it; the default reports it as a status row.

    With ``min_partitions``, an archive listing held in fewer partitions (say one
    small Parquet file) is spread round-robin first, so inflating and parsing use
    the cluster; a listing already split wider is left as it is, with no shuffle.
    """
    keep = list(keep)
    if members not in ("all", "last"):
        raise ValueError(f"members must be 'all' or 'last', not {members!r}")
    if min_partitions and not archives.isStreaming:
        if archives.rdd.getNumPartitions() < min_partitions:
            archives = archives.repartition(min_partitions)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in archives.schema.fields
                       if f.name in keep)
    schema = SCAN_COLUMNS + (", " + fields if fields else "")
    scan = archives.select("path", "content", *keep).mapInArrow(
        _scanner(prefix, charset, batch_lines, keep, members, lone_cr), schema
    )
    if on_error == "raise":
        bad = (F.col("kind") == "archive") & F.col("problem").isNotNull()
        message = F.concat(F.lit("archive "), F.col("path"), F.lit(": "), F.col("problem"))
        scan = scan.where(F.when(bad, F.raise_error(message).cast("boolean")).otherwise(F.lit(True)))
    elif on_error != "report":
        raise ValueError(f"on_error must be 'report' or 'raise', not {on_error!r}")
    return scan


def member_lines(scan: DataFrame, keep=()) -> DataFrame:
    """The line rows of a ``zip_lines`` scan: path, member, line_no, value."""
    return scan.where(F.col("kind") == "line").select("path", "member", "line_no", "value", *keep)


def archive_status(scan: DataFrame, keep=()) -> DataFrame:
    """One row per archive of a ``zip_lines`` scan: path, problem (NULL if readable)."""
    return scan.where(F.col("kind") == "archive").select("path", "problem", *keep)


def archive_problems(scan: DataFrame, keep=()) -> DataFrame:
    """The archives of a ``zip_lines`` scan that cannot load: path, problem."""
    return archive_status(scan, keep).where(F.col("problem").isNotNull())


def read_archive_files(spark: SparkSession, paths, recursive: bool = True) -> DataFrame:
    """Archive files on storage as (path, modificationTime, length, content)."""
    reader = spark.read.format("binaryFile").option("pathGlobFilter", "*.zip")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.load(paths)
