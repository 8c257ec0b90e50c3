"""The whole star kept current while raw sales arrive as a stream.

Each micro-batch first adds the dimension members that it is the first to name, numbered after all
earlier ones, and then its sales, which look their ids up in the dimensions as written. Every
addition appears at once and under the number of its batch. A batch that is repeated after a stop
finds what it had added and only adds the rest, so an id never changes and no row lands twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from petstar.functions.convert import to_sale_date
from petstar.operators.fact import build_fact
from petstar.operators.star import build_star
from petstar.operators.upsert import members_of, new_dates, new_keyed_members
from petstar.plans.concurrent import run_together
from petstar.schema import DATE_DIM_COLUMNS, KEYED_DIMS, RAW_SCHEMA, STAR_TABLES
from petstar.sources.catalog import TableStore


def create_star(store: TableStore) -> None:
    """Create those of the seven tables that ``store`` lacks, without rows."""
    if all(store.holds(t) for t in STAR_TABLES):
        return
    for name, table in build_star(store.spark.createDataFrame([], RAW_SCHEMA)).items():
        if not store.holds(name):
            store.write(name, table)


def add_batch(store: TableStore, raw: DataFrame, batch: str) -> None:
    """Add the members and sales of one batch of raw rows, each once for each name of a ``batch``."""
    keys = {spec.name: raw.select(*spec.keys).distinct() for spec in KEYED_DIMS}
    keys["dim_date"] = raw.select(to_sale_date("sale_date").alias("full_date")).distinct()

    def add(name: str, new) -> DataFrame:
        if not store.holds(name, batch):
            store.append(name, new(store.read(name)), batch)
        return members_of(store.read(name), keys[name])

    tasks = {spec.name: (lambda spec=spec: add(spec.name, lambda old: new_keyed_members(old, raw, spec))) for spec in KEYED_DIMS}
    tasks["dim_date"] = lambda: add("dim_date", lambda old: new_dates(old, raw).select(*DATE_DIM_COLUMNS))
    lookups = run_together(tasks)
    if not store.holds("fact_sales", batch):
        store.append("fact_sales", build_fact(raw, lookups), batch)


def start_star(raw: DataFrame, database: str, checkpoint_dir: str, location: str | None = None,
               available_now: bool = True) -> StreamingQuery:
    """Keep the star in ``database`` current with the stream ``raw`` of raw rows.

    Run it again with the same ``checkpoint_dir`` to continue where the last run stopped.
    """
    create_star(TableStore(raw.sparkSession, database, location))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        # One job fills the cache. The jobs of add_batch start together and would all wait for its same parts.
        batch.count()
        add_batch(TableStore(batch.sparkSession, database, location), batch, str(batch_id))
        batch.unpersist()

    writer = raw.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def star_summary(spark: SparkSession, database: str) -> DataFrame:
    """Per dimension, its members and the sales that point at one of them."""
    store = TableStore(spark, database)
    ids = {**{spec.short: (spec.name, spec.id_col) for spec in KEYED_DIMS}, "date": ("dim_date", "date_id")}
    linked = store.read("fact_sales").agg(*[F.count(id_col).alias(short) for short, (_, id_col) in ids.items()])
    linked = linked.select(F.explode(F.array(*[F.struct(F.lit(s).alias("dimension"), F.col(s).alias("linked_sales")) for s in ids])).alias("r")).select("r.*")
    members = reduce(DataFrame.unionAll, [store.read(table).agg(F.count(F.lit(1)).alias("members")).select(
        F.lit(short).alias("dimension"), "members") for short, (table, _) in ids.items()])
    return members.join(linked, "dimension")
