"""A samples table made of several folders, so that a load writes only what it adds or changes.

A version is a list of folders. Added rows get a folder of their own. When stored rows change, the sample
years that they belong to are written anew, and the version notes that older folders no longer count for
these years. Folders are never altered, so an earlier version stays readable, and a load that fails halfway
leaves the table as it was.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldobs.operators.ids import stored_max_id
from fieldobs.schemas import SAMPLES
from fieldobs.session import new_output_path
from fieldobs.sinks.files import write_samples_version

#: Stands for the year of samples without a time.
NO_YEAR = 0
_PARTS = "position int, path string, replaced array<int>"


def sample_year(df: DataFrame) -> Column:
    """The year of each row: the folder's partition column, which prunes files, or else from its time."""
    year = F.col("sample_year") if "sample_year" in df.columns else F.year("sample_datetime")
    return F.coalesce(year, F.lit(NO_YEAR))


def years_of(samples: DataFrame) -> list[int]:
    """The calendar years that a batch has samples for, at most a few thousand."""
    return sorted(r[0] for r in samples.select(sample_year(samples)).distinct().collect())


@dataclass(frozen=True)
class Part:
    """A folder of samples, and the years that later parts hold instead of it."""

    path: str
    replaced: tuple[int, ...] = ()


@dataclass(frozen=True)
class SamplesVersion:
    """The samples table at one point in time."""

    spark: SparkSession
    parts: tuple[Part, ...]

    def rows(self, years: list[int] | None = None) -> DataFrame:
        """The version's samples, all or those of some years."""
        found = None
        for part in self.parts:
            stored = self.spark.read.schema(SAMPLES).parquet(part.path)
            year = sample_year(stored)
            if part.replaced:
                stored = stored.filter(~year.isin(list(part.replaced)))
            if years is not None:
                stored = stored.filter(year.isin(years))
            stored = stored.select(SAMPLES.names)
            found = stored if found is None else found.unionByName(stored)
        return found

    def with_added(self, rows: DataFrame, name: str = "samples") -> SamplesVersion:
        """The next version, with rows whose keys and ids are new."""
        path = write_samples_version(rows, new_output_path(self.spark, name))
        return replace(self, parts=(*self.parts, Part(path)))

    def with_years(self, years: list[int], rows: DataFrame, name: str = "samples") -> SamplesVersion:
        """The next version, where ``rows`` are all samples of ``years``."""
        older = tuple(replace(p, replaced=tuple(sorted({*p.replaced, *years}))) for p in self.parts)
        return replace(self, parts=older).with_added(rows, name)

    def last_id(self) -> int:
        return max(stored_max_id(self.spark.read.schema(SAMPLES).parquet(p.path)) for p in self.parts)

    def save(self, path: str) -> str:
        """Write the list of folders, by which :func:`open_version` finds the version again."""
        rows = [(i, p.path, list(p.replaced)) for i, p in enumerate(self.parts)]
        self.spark.createDataFrame(rows, _PARTS).coalesce(1).write.parquet(path)
        return path


def version_of(spark: SparkSession, path: str) -> SamplesVersion:
    """A stored samples table, partitioned by ``sample_year`` or not, as the first version."""
    return SamplesVersion(spark, (Part(path),))


def open_version(spark: SparkSession, path: str) -> SamplesVersion:
    rows = spark.read.parquet(path).orderBy("position").collect()
    return SamplesVersion(spark, tuple(Part(r.path, tuple(r.replaced)) for r in rows))
