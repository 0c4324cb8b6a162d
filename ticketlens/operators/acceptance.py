"""Acceptance of a fresh extract: every table checked by what its schema and keys declare."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticketlens import schemas

#: Columns that identify a row; elsewhere all columns but the counted figure do.
KEYS = {"event_catalog": ["event_id"], "bookings": ["event_id", "booking_id"], "city_gazetteer": ["city", "country"]}
FIGURES = {"pageviews", "total_bookings"}
#: Columns that tie a row to an event of the catalog.
OWNERS = ["event_id", "subdomain"]


def schema_faults(table: DataFrame, declared: T.StructType) -> list[str]:
    """Declared columns that ``table`` lacks or has with another type; zoned timestamps pass for unzoned ones."""
    present = {f.name: f.dataType for f in table.schema.fields}
    faults = []
    for column in declared.fields:
        found = present.get(column.name)
        if isinstance(found, T.TimestampType) and isinstance(column.dataType, T.TimestampNTZType):
            continue
        if found != column.dataType:
            faults.append(f"{column.name} is {found.simpleString() if found else 'missing'}, "
                          f"not {column.dataType.simpleString()}")
    return faults


def table_report(name: str, table: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row on ``table``, also when it is empty.

    Columns: table_name, rows, repeat_rows (beyond the first of equal rows),
    incomplete_rows (with a null), conflicting_keys (keys of several different
    rows), orphan_rows (of no catalog event). Only declared columns count, and
    nulls are equal.
    """
    columns = schemas.TABLES[name].names
    keys = KEYS.get(name, [c for c in columns if c not in FIGURES])
    incomplete = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])
    owner = next((c for c in OWNERS if c in columns), None) if name != "event_catalog" else None
    # Equal rows are counted first, then keys: neither step holds one event's rows together.
    by_key = (table.groupBy(*columns).agg(F.count("*").alias("n"))
              .groupBy(*keys).agg(F.sum("n").alias("n"), F.count("*").alias("different"),
                                  F.sum(F.when(incomplete, F.col("n")).otherwise(0)).alias("incomplete")))
    orphan = F.lit(0)
    if owner:
        by_owner = by_key.groupBy(owner).agg(
            *[F.sum(c).alias(c) for c in ("n", "different", "incomplete")],
            F.sum(F.when(F.col("different") > 1, 1).otherwise(0)).alias("conflicts"))
        by_key = by_owner.join(catalog.select(owner).distinct().withColumn("known", F.lit(True)), owner, "left")
        orphan = F.when(F.col("known").isNull(), F.col("n")).otherwise(0)
    else:
        by_key = by_key.withColumn("conflicts", F.when(F.col("different") > 1, 1).otherwise(0))
    figures = {"rows": F.col("n"), "repeat_rows": F.col("n") - F.col("different"), "incomplete_rows": F.col("incomplete"),
               "conflicting_keys": F.col("conflicts"), "orphan_rows": orphan}
    return by_key.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(n) for n, c in figures.items()]).select(
        F.lit(name).alias("table_name"), *figures)


def check_schemas(tables: dict[str, DataFrame]) -> None:
    """Raise a ValueError that lists every undeclared type and missing column of all ``tables``."""
    faults = [f"{name}: {fault}" for name, table in tables.items() for fault in schema_faults(table, schemas.TABLES[name])]
    if faults:
        raise ValueError("tables differ from their declared schemas: " + "; ".join(faults))


def acceptance_report(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_report`` of every table in ``tables``, by its declared name; event_catalog must be among them."""
    catalog = tables["event_catalog"]
    return reduce(DataFrame.unionByName, [table_report(name, table, catalog) for name, table in tables.items()])


def _report_sql(name: str) -> str:
    columns = schemas.TABLES[name].names
    keys = KEYS.get(name, [c for c in columns if c not in FIGURES])
    owner = "subdomain" if name.startswith("funnel") else "event_id"
    orphans = "0" if name in ("event_catalog", "city_gazetteer") else (
        f"(select count(*) from {name} t where not exists (select 1 from event_catalog c where c.{owner} = t.{owner}))")
    whole = ", ".join(columns)
    return f"""
      select '{name}' as table_name, (select count(*) from {name}) as rows,
        (select count(*) from {name}) - (select count(*) from (select distinct {whole} from {name})) as repeat_rows,
        (select count(*) from {name} where {' or '.join(f'{c} is null' for c in columns)}) as incomplete_rows,
        (select count(*) from (select 1 from (select distinct {whole} from {name}) group by {', '.join(keys)}
                               having count(*) > 1)) as conflicting_keys,
        {orphans} as orphan_rows"""


# DuckDB statement of the report on all tables.
EXTRACT_ACCEPTANCE_REPORT_SQL = " union all ".join(map(_report_sql, schemas.TABLES))
