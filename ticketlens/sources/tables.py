"""Table readers that enforce the declared schemas.

Each reader selects the declared columns cast to their declared types, in
declared order, followed by any extra columns the source carries. Parquet
column pruning and filter pushdown still apply: the casts are no-ops for
matching types, and Catalyst pushes predicates through them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticketlens import schemas
from ticketlens.session import table_path


def _utc_wall_time(spark: SparkSession, column):
    """A zoned timestamp as UTC wall time, independent of the session zone."""
    session_tz = spark.conf.get("spark.sql.session.timeZone")
    return F.convert_timezone(F.lit(session_tz), F.lit("UTC"), column.cast("timestamp_ntz"))


def conform(df: DataFrame, schema: T.StructType, spark: SparkSession | None = None) -> DataFrame:
    """Cast ``df`` to ``schema``; declared columns first, extra columns kept."""
    spark = spark or df.sparkSession
    present = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"missing declared columns: {missing}")
    cols = []
    for field in schema.fields:
        src = F.col(field.name)
        if isinstance(field.dataType, T.TimestampNTZType) and isinstance(present[field.name], T.TimestampType):
            src = _utc_wall_time(spark, src)
        elif present[field.name] != field.dataType:
            src = src.cast(field.dataType)
        cols.append(src.alias(field.name))
    declared = {f.name for f in schema.fields}
    cols += [F.col(name) for name in df.columns if name not in declared]
    return df.select(*cols)


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` of ``base``, a folder or catalog schema, with its declared schema."""
    return getattr(load_tables(spark, base), name)


def read_stream(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a stream of Parquet files under ``path``.

    The declared schema is imposed at the source, so files with another shape
    fail instead of silently changing the job.
    """
    reader = spark.readStream.schema(schemas.ALL_TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


@dataclass
class Tables:
    """Lazy handles to every input table of one folder or catalog schema."""

    spark: SparkSession
    base: str
    sources: dict[str, str] = field(default_factory=dict)

    def raw(self, name: str) -> DataFrame:
        """Table ``name`` as it is stored."""
        source = self.sources.get(name)
        if source is None:
            source = table_path(self.base, name) if "/" in self.base else f"{self.base}.{name}"
        return self.spark.read.parquet(source) if "/" in source else self.spark.table(source)

    def __getattr__(self, name: str) -> DataFrame:
        """Table ``name`` with its declared schema."""
        if name in schemas.ALL_TABLES:
            return conform(self.raw(name), schemas.ALL_TABLES[name], self.spark)
        raise AttributeError(name)


def load_tables(spark: SparkSession, base: str, sources: dict[str, str] | None = None) -> Tables:
    """Handles to every table of ``base``: a folder with ``<name>.parquet`` files, or a schema of Spark's catalog.

    ``sources`` gives single tables a path or catalog name of their own. What
    has a slash is a path, all else a catalog name.
    """
    return Tables(spark, base, sources or {})
