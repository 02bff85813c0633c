"""Row-level updates to stored tables that rewrite only the affected partitions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tillhouse.operators.joins import anti_join, split_by_prefilter
from tillhouse.operators.sizing import is_large
from tillhouse.sources.store import Store, Table


def apply_changes(store: Store, table: Table, changes: DataFrame) -> set[str]:
    """Delete rows with ``sign`` -1, insert rows with +1, and return the affected partitions.

    ``changes`` is read several times, so it should be materialized.
    """
    if affected_partitions := _collect_partitions(table, changes):
        deleted_keys = changes.filter("sign < 0").select(*table.key)
        retained_df = _exclude_keys(
            store.read(table, affected_partitions), deleted_keys
        )
        merged_df = retained_df.unionByName(changes.filter("sign > 0").drop("sign"))
        store.replace_partitions(table, merged_df, affected_partitions)
    return affected_partitions


def add_to_totals(
    store: Store, table: Table, increments: DataFrame, count: str
) -> None:
    """Add increments to an aggregate table whose non-key columns are all sums.

    A row is deleted when its ``count`` column falls to 0.
    """
    schema = store.read(table).schema
    sum_fields = [field for field in schema if field.name not in table.key]

    def sum_by_key(df: DataFrame) -> DataFrame:
        totals = [
            F.sum(field.name).cast(field.dataType).alias(field.name)
            for field in sum_fields
        ]
        return df.groupBy(*table.key).agg(*totals).select(schema.names)

    any_nonzero = " OR ".join(f"{field.name} != 0" for field in sum_fields)
    increments = store.keep(sum_by_key(increments).filter(any_nonzero))
    if affected_partitions := _collect_partitions(table, increments):
        merged_df = sum_by_key(
            store.read(table, affected_partitions).union(increments)
        ).filter(col(count) != 0)
        store.replace_partitions(table, merged_df, affected_partitions)


def _exclude_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join against ``keys``, prefiltering large tables to shuffle only possible matches."""
    if not is_large(df):
        return anti_join(df, keys)
    candidates_df, unmatched_df = split_by_prefilter(df, keys)
    return unmatched_df.union(anti_join(candidates_df, keys))


def _collect_partitions(table: Table, df: DataFrame) -> set[str]:
    """Collect the distinct partition values in ``df``; a table's partition count is bounded."""
    partitions = df.select(expr(table.partition_by).cast("string")).distinct()
    return {name for (name,) in partitions.collect()}
