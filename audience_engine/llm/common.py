"""What the corpus operators share: input reading, bounded samples, batches."""

from __future__ import annotations

import functools
import tempfile
import zipfile
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from audience_engine.session import apply_defaults, cut_lineage, written
from audience_engine.sources.tables import read_table

# Bytes that separate words: space, tab, line feed, vertical tab, form feed, return.
SPACES = r"[\x20\x09-\x0D]+"
# Rows per Arrow batch. Texts can be very long, so a batch holds few of them.
ROWS_PER_BATCH = 1000


@functools.lru_cache(maxsize=1)
def _send_package(application: str) -> tempfile.TemporaryDirectory:
    """Give this package to the Python workers of all executors, as --py-files does.

    Spark serves the archive from the driver's folder that is returned; the folder
    goes when the driver ends.
    """
    package = Path(__file__).resolve().parents[1]
    folder = tempfile.TemporaryDirectory(prefix="package-")
    archive = f"{folder.name}/{package.name}.zip"
    with zipfile.ZipFile(archive, "w") as z:
        for source in sorted(package.rglob("*.py")):
            z.write(source, source.relative_to(package.parent))
    SparkSession.getActiveSession().sparkContext.addPyFile(archive)
    return folder


def prepare(spark: SparkSession) -> None:
    """Apply the library's session settings, keep Arrow batches small enough for long
    texts, and let Python workers import this package."""
    apply_defaults(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_PER_BATCH))
    _send_package(spark.sparkContext.applicationId)


def corpus_job(fn):
    """Mark a function of (spark, input folder): it runs in a prepared session."""
    @functools.wraps(fn)
    def run(spark: SparkSession, sf_dir: str, *args, **kwargs):
        prepare(spark)
        return fn(spark, sf_dir, *args, **kwargs)
    return run


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "documents")


def fold_of(id_column: str, folds: int) -> Column:
    """The fold of a row: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(id_column).cast("string")) % folds


def bounded_sample(rows: DataFrame, id_column: str, at_most: int) -> DataFrame:
    """About ``at_most`` rows, or all if there are fewer; the same rows on every run.

    Rows are chosen by a hash of their id against a share fixed by one count, so
    no rows are sorted or gathered to choose them. Only for fitting models.
    """
    total = rows.count()
    if total <= at_most:
        return rows
    limit = int(at_most / total * (1 << 32))
    return rows.filter(F.pmod(F.xxhash64(F.col(id_column)), F.lit(1 << 32)) < limit)


def sample_of_each(rows: DataFrame, group: str, id_column: str, at_most: int, at_least: int = 50) -> DataFrame:
    """About ``at_most`` rows with an equal number of each group, or all of a group that has fewer.

    A group keeps about ``at_least`` rows, or all it has, however many groups there are.
    Chosen as in ``bounded_sample``, with a share for each group fixed by one count.
    """
    counts = {r[group]: r["count"] for r in rows.groupBy(group).count().collect()}
    left, each = at_most, at_least
    for k, n in enumerate(sorted(counts.values())):
        each = max(at_least, left // (len(counts) - k))
        if n > each:
            break
        left -= n
    limits = [(g, int(each / n * (1 << 32))) for g, n in counts.items() if n > each]
    if not limits:
        return rows
    shares = rows.sparkSession.createDataFrame(limits, "_group string, _limit long")
    place = F.pmod(F.xxhash64(F.col(id_column)), F.lit(1 << 32))
    return (rows.join(F.broadcast(shares), F.col(group) == F.col("_group"), "left")
            .filter(F.col("_limit").isNull() | (place < F.col("_limit"))).select(rows.columns))


def words(text: Column) -> Column:
    """The words of a text as an array; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


__all__ = ["ROWS_PER_BATCH", "SPACES", "bounded_sample", "corpus_job", "cut_lineage",
           "documents", "fold_of", "prepare", "sample_of_each", "words", "written"]
