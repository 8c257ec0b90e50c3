"""What a reload would change: two star snapshots compared member by member.

Before a rebuilt star replaces the one the marts were built from, a team wants
to know, per dimension, how many natural keys the rebuild adds, drops, changes
(same key, different attribute values) and keeps as they were. Ids are left
out: a rebuild may number members differently without changing them.

The comparison is exact even when a snapshot holds a natural key more than
once: each side is reduced to its distinct member rows with their counts, the
two are joined full outer on null-safe equality of every column, and a key is
unchanged only when every one of its rows is on both sides equally often. Both
reductions aggregate map-side, and the per-key grouping sees a handful of rows
per key, since dimensions hold one member per natural key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petstar.operators.dims import DIM_DATE_SQL, keyed_dim_sql
from petstar.schema import DATE_DIM_COLUMNS, KEYED_DIMS

# Dimension name: (natural key, member columns without the id).
DIFF_DIMS = {
    **{spec.short: (list(spec.keys), list(spec.columns)) for spec in KEYED_DIMS},
    "date": (["full_date"], [c for c in DATE_DIM_COLUMNS if c != "date_id"]),
}

DIFF_COLUMNS = ("dimension", "keys_before", "keys_after", "added", "dropped", "changed",
                "unchanged")


def _members(dim: DataFrame, cols: list[str], tag: str) -> DataFrame:
    """Distinct member rows of ``dim`` with their counts; columns renamed ``{tag}{i}``."""
    return (dim.groupBy(*cols).agg(F.count(F.lit(1)).alias(f"{tag}n"))
            .select(*[F.col(c).alias(f"{tag}{i}") for i, c in enumerate(cols)], f"{tag}n"))


def dimension_diff(name: str, before: DataFrame, after: DataFrame, keys: list[str],
                   cols: list[str]) -> DataFrame:
    """One row: key counts of ``before`` and ``after`` and how the keys moved."""
    old = _members(before, cols, "o_")
    new = _members(after.select(*[F.col(c).cast(before.schema[c].dataType) for c in cols]),
                   cols, "n_")
    cond = [old[f"o_{i}"].eqNullSafe(new[f"n_{i}"]) for i in range(len(cols))]
    joined = old.join(new, cond, "full_outer")
    key_idx = [cols.index(k) for k in keys]
    per_key = (joined
               .groupBy(*[F.coalesce(f"o_{i}", f"n_{i}").alias(f"k_{i}") for i in key_idx])
               .agg(F.max(F.col("o_n").isNotNull()).alias("in_old"),
                    F.max(F.col("n_n").isNotNull()).alias("in_new"),
                    F.min(F.coalesce(F.col("o_n") == F.col("n_n"), F.lit(False))).alias("same")))

    def count_if(cond) -> F.Column:
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    in_old, in_new, same = F.col("in_old"), F.col("in_new"), F.col("same")
    return per_key.agg(
        count_if(in_old).alias("keys_before"),
        count_if(in_new).alias("keys_after"),
        count_if(~in_old).alias("added"),
        count_if(~in_new).alias("dropped"),
        count_if(in_old & in_new & ~same).alias("changed"),
        count_if(same).alias("unchanged"),
    ).select(F.lit(name).alias("dimension"), *DIFF_COLUMNS[1:])


def star_snapshot_diff(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """Per dimension (customer, seller, product, store, supplier, date), how ``after``
    differs from ``before``; both keyed by those short names."""
    parts = [dimension_diff(name, before[name], after[name], keys, cols)
             for name, (keys, cols) in DIFF_DIMS.items()]
    return reduce(DataFrame.unionByName, parts)


def _diff_sql(name: str, old_sql: str, new_sql: str, keys: list[str], cols: list[str]) -> str:
    col_list = ", ".join(cols)
    match = " AND ".join(f"o.{c} IS NOT DISTINCT FROM n.{c}" for c in cols)
    key_list = ", ".join(f"COALESCE(o.{k}, n.{k}) AS {k}" for k in keys)
    return (
        f"SELECT '{name}' AS dimension, "
        "CAST(SUM(CASE WHEN in_old THEN 1 ELSE 0 END) AS BIGINT) AS keys_before, "
        "CAST(SUM(CASE WHEN in_new THEN 1 ELSE 0 END) AS BIGINT) AS keys_after, "
        "CAST(SUM(CASE WHEN NOT in_old THEN 1 ELSE 0 END) AS BIGINT) AS added, "
        "CAST(SUM(CASE WHEN NOT in_new THEN 1 ELSE 0 END) AS BIGINT) AS dropped, "
        "CAST(SUM(CASE WHEN in_old AND in_new AND NOT same THEN 1 ELSE 0 END) AS BIGINT) "
        "AS changed, "
        "CAST(SUM(CASE WHEN same THEN 1 ELSE 0 END) AS BIGINT) AS unchanged FROM ("
        f"SELECT {', '.join(keys)}, BOOL_OR(o_n IS NOT NULL) AS in_old, "
        "BOOL_OR(n_n IS NOT NULL) AS in_new, BOOL_AND(COALESCE(o_n = n_n, FALSE)) AS same "
        f"FROM (SELECT {key_list}, o.cnt AS o_n, n.cnt AS n_n "
        f"FROM (SELECT {col_list}, COUNT(*) AS cnt FROM ({old_sql}) GROUP BY {col_list}) o "
        f"FULL OUTER JOIN (SELECT {col_list}, COUNT(*) AS cnt FROM ({new_sql}) "
        f"GROUP BY {col_list}) n ON {match}) j GROUP BY {', '.join(keys)}) k")


def _star_snapshot_diff_sql() -> str:
    new = {spec.short: keyed_dim_sql(spec) for spec in KEYED_DIMS}
    new["date"] = DIM_DATE_SQL
    return " UNION ALL ".join(
        _diff_sql(name, f"SELECT * FROM star_{name}", new[name], keys, cols)
        for name, (keys, cols) in DIFF_DIMS.items())


# Reference SQL: the star snapshot tables ``star_*`` before, the dimensions
# built from the raw table ``mock_data`` after.
STAR_SNAPSHOT_DIFF_SQL = _star_snapshot_diff_sql()
