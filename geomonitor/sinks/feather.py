"""Files for tools that read one site at a time: Feather archives and texts.

The rows of a site are sorted by Spark and written by one task as they come, a batch at a time, so
no site has to fit in memory. A file appears under its name only when it is complete.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import arrow_location, keep_for_run


def _by_site(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Batches cut where the site changes."""
    for batch in batches:
        sites = batch.column("site_id").to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(sites[1:] != sites[:-1]) + 1).tolist(), len(sites)]
        for start, stop in zip(cuts, cuts[1:]):
            if stop > start:
                yield sites[start], batch.slice(start, stop - start).drop_columns("site_id")


class _Lines:
    """Writes the column ``line`` of record batches as text."""

    def __init__(self, file, schema: pa.Schema):
        self.file = file

    def write_batch(self, batch: pa.RecordBatch) -> None:
        self.file.write("".join(f"{line}\n" for line in batch.column("line").to_pylist()).encode())

    def close(self) -> None:
        pass


def _write_sites(rows: DataFrame, out: str, file_name: str, order: Sequence[Column], new_writer: Callable) -> DataFrame:
    """Write the rows of each site in ``order`` to ``<out>/<site_id>/<file_name>``; returns the sites written."""
    spark = rows.sparkSession
    _, uri = arrow_location(spark, out)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import uuid

        from pyarrow import fs

        system, base = fs.FileSystem.from_uri(uri)
        site = file = writer = None

        def finish() -> pa.RecordBatch:
            writer.close()
            file.close()
            system.move(unfinished, f"{base}/{site}/{file_name}")
            return pa.RecordBatch.from_pylist([{"site_id": site}])

        for next_site, batch in _by_site(batches):
            if next_site != site:
                if writer:
                    yield finish()
                site = next_site
                system.create_dir(f"{base}/{site}")
                unfinished = f"{base}/{site}/_{uuid.uuid4().hex}-{file_name}"
                file = system.open_output_stream(unfinished)
                writer = new_writer(file, batch.schema)
            writer.write_batch(batch)
        if writer:
            yield finish()

    written = rows.repartition("site_id").sortWithinPartitions("site_id", *order).mapInArrow(write, "site_id string")
    return keep_for_run(written, f"written-{file_name}")


def write_site_texts(lines: DataFrame, out: str, file_name: str, order: Sequence[str]) -> DataFrame:
    """Write the column ``line`` to ``<out>/<site_id>/<file_name>``, sorted by ``order`` (nulls first); returns the sites written."""
    return _write_sites(lines, out, file_name, [F.col(c).asc_nulls_first() for c in order], _Lines)


def write_site_archives(rows: DataFrame, out: str, archive: str, order: Sequence[str]) -> DataFrame:
    """Write ``rows`` without their ``site_id`` to ``<out>/<site_id>/<archive>.feather``, sorted by ``order`` (nulls last).

    Returns a row per written file, read back from it: ``site_id``, ``archive``, ``n_rows`` and
    ``column_names``, joined by commas. A site without rows gets no file.
    """
    spark = rows.sparkSession
    _, uri = arrow_location(spark, out)

    def read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import dataset, fs

        system, base = fs.FileSystem.from_uri(uri)
        for batch in batches:
            files = [dataset.dataset(f"{base}/{site}/{archive}.feather", format="feather", filesystem=system) for site in batch.column("site_id").to_pylist()]
            columns = [batch.column("site_id"), pa.array([archive] * len(files)), pa.array([f.count_rows() for f in files], pa.int64()),
                       pa.array([",".join(f.schema.names) for f in files], pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["site_id", "archive", "n_rows", "column_names"])

    written = _write_sites(rows, out, f"{archive}.feather", [F.col(f"`{c}`").asc_nulls_last() for c in order], pa.ipc.new_file)
    return written.mapInArrow(read_back, "site_id string, archive string, n_rows bigint, column_names string")
