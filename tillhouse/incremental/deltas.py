"""Compute the changes caused by a batch, using only the affected records.

The staged versions of those records form a self-contained subset of the warehouse. Running the
full-rebuild transformations on it, without and with the batch, yields every table's changes. There
is no separate merge logic that could drift from a rebuild, and stale or duplicate rows are no-ops.

Versions are looked up by id, so the cost scales with the batch rather than the history. A rollback
is the same diff in reverse.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cached_property
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, trim, when

from tillhouse.feeds import FEEDS, ORDER_ITEMS, ORDERS, Feed
from tillhouse.functions.numbers import AMOUNT_TYPE
from tillhouse.operators.joins import anti_join
from tillhouse.operators.rows import drop_missing_keys, diff_snapshots, union_all
from tillhouse.operators.sizing import is_large
from tillhouse.sources.scratch import materialize_all
from tillhouse.sources.store import Store, Table
from tillhouse.warehouse.model import SalesModel
from tillhouse.warehouse.staging import StagingSnapshot
from tillhouse.warehouse.tables import CLEAN


class Delta:
    """The effect of a batch of staged rows, relative to the store's ``other`` staged rows.

    With both feeds, it covers the affected orders and all their lines, so that order-level metrics
    can be compared too. If ``whole_orders`` is False, orders outside the batch include only the
    lines that can change. If ``is_rollback`` is True, the batch is removed instead of added.
    """

    def __init__(
        self,
        store: Store,
        other: StagingSnapshot,
        delivery: Mapping[Feed, DataFrame],
        is_rollback: bool = False,
        whole_orders: bool = True,
    ):
        self.delivery = delivery
        self.rules = SalesModel.from_store(store).rules
        self._other = other
        self._withdrawal = is_rollback
        self._whole_orders = whole_orders
        self._keep = store.keep
        self._shared = [
            CLEAN[feed]
            for feed in delivery
            if CLEAN[feed] in store and is_large(delivery[feed])
        ]
        self._table_changes: dict[Table, DataFrame] = {}
        self._lock = Lock()

    @property
    def before(self) -> SalesModel:
        """The affected records before the change."""
        return self._affected(with_delivery=self._withdrawal)

    @property
    def after(self) -> SalesModel:
        """The affected records after the change."""
        return self._affected(with_delivery=not self._withdrawal)

    def changes(self, get_df: Callable[[SalesModel], DataFrame]) -> DataFrame:
        """Return the removed (``sign`` -1) and added (+1) rows of an order- or line-level table."""
        return diff_snapshots(get_df(self.before), get_df(self.after))

    def table_changes(self, table: Table) -> DataFrame:
        """Return the :meth:`changes` of a warehouse table, materialized once for all consumers."""
        if table not in self._table_changes:
            self._table_changes[table] = self._keep(
                self.changes(lambda model: model.table(table))
            )
        return self._table_changes[table]

    def _affected(self, with_delivery: bool) -> SalesModel:
        with self._lock:
            return self._models[with_delivery]

    @cached_property
    def _models(self) -> dict[bool, SalesModel]:
        """The affected records without and with the batch; large inputs are cleaned only once."""
        without_batch = self._other_versions()
        with_batch = {
            feed: df.unionByName(self.delivery[feed])
            for feed, df in without_batch.items()
        }
        return {False: self._model_of(without_batch), True: self._model_of(with_batch)}

    def _model_of(self, versions: Mapping[Feed, DataFrame]) -> SalesModel:
        model = SalesModel(versions.get, self.rules, sifted=True)
        return model.sharing(*self._shared, keep=self._keep)

    def _other_versions(self) -> dict[Feed, DataFrame]:
        """Look up the affected records' versions outside the batch, once for all tables."""
        lookup = self._other.lookup
        line_key = ORDER_ITEMS.key
        ids = {feed: _select_keys(df, feed.key) for feed, df in self.delivery.items()}
        if len(ids) < len(FEEDS):
            return {feed: self._keep(lookup(feed, ids[feed])) for feed in ids}
        if not self._whole_orders:
            # The batch alone determines which lines can change, so one lookup by id finds them all.
            affected_line_ids = ids[ORDER_ITEMS].union(
                _select_keys(lookup(ORDER_ITEMS, ids[ORDERS]), line_key)
            )
            lines = self._keep(lookup(ORDER_ITEMS, self._keep(affected_line_ids)))
            return {
                ORDERS: self._keep(lookup(ORDERS, self._order_ids(lines))),
                ORDER_ITEMS: lines,
            }
        existing_lines = self._keep(lookup(ORDER_ITEMS, ids[ORDER_ITEMS]))
        order_ids = self._order_ids(existing_lines)
        order_line_ids = _select_keys(lookup(ORDER_ITEMS, order_ids), line_key)
        sibling_ids = self._keep(
            anti_join(order_line_ids, _select_keys(existing_lines, line_key).distinct())
        )
        versions = {
            ORDERS: lookup(ORDERS, order_ids),
            ORDER_ITEMS: lookup(ORDER_ITEMS, sibling_ids),
        }
        versions = materialize_all(versions, self._keep)
        return versions | {ORDER_ITEMS: existing_lines.union(versions[ORDER_ITEMS])}

    def _order_ids(self, lines: DataFrame) -> DataFrame:
        """Return the distinct order ids referenced by the batch or the given line versions."""
        source_dfs = [*self.delivery.values(), lines]
        return self._keep(
            union_all(_select_keys(df, "order_id") for df in source_dfs).distinct()
        )


@dataclass(frozen=True)
class IncrementalTable:
    """A stored table with its full-build and incremental-update functions.

    ``history`` lists the stored tables that the update reads; those are updated first.
    ``whole_orders`` indicates whether the update also needs the unchanged lines of affected orders.
    ``shortcut`` computes the same rows as ``build`` more cheaply, from data already in the store.
    """

    table: Table
    build: Callable[[SalesModel], DataFrame]
    update: Callable[[Store, Delta], None]
    history: tuple[Table, ...] = ()
    whole_orders: bool = True
    shortcut: Callable[[Store], DataFrame] | None = None


def compute_fact_changes(delta: Delta) -> DataFrame:
    """Return each inserted, updated or deleted fact row, with its effect on valid revenue."""
    side_conditions = {"old": col("sign") < 0, "new": col("sign") > 0}
    value_columns = [
        F.max(when(condition, col(name))).alias(f"{side}_{name}")
        for name in ("order_date", "status", "net_revenue")
        for side, condition in side_conditions.items()
    ]
    net_sign = F.sum("sign")
    change_type = (
        when(net_sign > 0, "insert").when(net_sign < 0, "delete").otherwise("update")
    )
    revenue_delta = F.sum(expr("int(sign * is_valid_sale) * net_revenue")).cast(
        AMOUNT_TYPE
    )
    return (
        delta.changes(lambda model: model.lines)
        .groupBy("order_item_id")
        .agg(
            change_type.alias("change_type"),
            *value_columns,
            revenue_delta.alias("valid_revenue_delta"),
        )
    )


def _select_keys(staged: DataFrame, column: str) -> DataFrame:
    return drop_missing_keys(staged.select(trim(column).alias(column)), column)
