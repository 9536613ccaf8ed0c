"""Incrementally update the stored order log and feature table from the order change feed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regulars.catalogue import FeatureSettings
from regulars.operators.features import (
    customer_features,
    recency_matches_as_of,
    with_recency,
)
from regulars.operators.feed import (
    to_tracked_orders,
    is_known_kind,
    merge_messages,
    to_signed_changes,
    filter_active_orders,
)
from regulars.operators.months import resolve_month_origin
from regulars.operators.orders import filter_customer_orders
from regulars.schema import CUSTOMER_COL, require_columns
from regulars.sources.folders import materialize
from regulars.sources.workspace import Workspace


class OrderStore:
    """A persisted order table that is updated by merging batches of change feed messages."""

    def __init__(self, workspace: Workspace, name: str = "orders") -> None:
        self._orders = workspace.keyed_table(name, ["order_seq"])
        self._unknown = workspace.keyed_table(f"{name}_quarantine", ["message_id"])

    def create(self, orders: DataFrame) -> None:
        """Create the table from the initial order log if it does not already exist."""
        require_columns(
            orders, ["order_seq"], "the feed names orders by number, but the log"
        )
        self._orders.create(to_tracked_orders(orders))

    def last_batch(self) -> int:
        """Return the id of the latest merged batch, or 0 if none has been merged."""
        return self._orders.last_batch()

    def merge(self, messages: DataFrame, batch_id: int | None = None) -> None:
        """Merge messages as the next batch, or replay ``batch_id``. This is idempotent."""
        batch_id = batch_id or self.last_batch() + 1
        self._unknown.create_empty(messages.schema)
        self._unknown.apply(batch_id, messages.filter(~is_known_kind()))
        existing_orders = self._orders.lookup(
            messages.select("order_seq"), before=batch_id
        )
        self._orders.apply(batch_id, merge_messages(existing_orders, messages))

    def read(self) -> DataFrame:
        """Return the active orders, each with its ``origin``: log, updated or inserted."""
        return filter_active_orders(self._orders.read())

    def quarantined(self) -> DataFrame:
        """Return the deduplicated messages of unknown kind."""
        return self._unknown.read()

    def changes(self, after: int) -> DataFrame:
        """Return changes after batch ``after``: old rows with ``sign`` -1 and new rows with 1."""
        return to_signed_changes(self._orders.upserts(after))


class FeatureStore:
    """Customer features for an :class:`OrderStore`, recomputed only for affected customers.

    Each refresh is recorded under the id of the order batch that it reflects, so the next refresh
    catches up after an interrupted or skipped one.
    """

    def __init__(
        self, workspace: Workspace, orders: OrderStore, name: str = "current_features"
    ) -> None:
        self._orders = orders
        self._features = workspace.keyed_table(name, [CUSTOMER_COL], clustered=False)
        self._settings = workspace.table(f"{name}_settings")

    def create(self, settings: FeatureSettings) -> None:
        """Build the full table and pin its month origin if the table does not already exist."""
        if not self._features.exists():
            orders = self._orders.read()
            settings = resolve_month_origin(settings, orders)
            self._settings.write_manifest(settings.to_json())
            self._features.create(
                customer_features(orders, settings), self._orders.last_batch()
            )

    def settings(self) -> FeatureSettings:
        """Return the settings of the stored features, with the as-of date of the last refresh."""
        return FeatureSettings.from_json(
            self._settings.manifest(self._settings.latest())
        )

    def refresh(self, as_of: date) -> None:
        """Upsert the old and new customers of each changed order; delete those with no orders left.

        If ``as_of`` has changed, also recompute every customer's recency from their stored dates.
        """
        orders = self._orders.read()
        settings = resolve_month_origin(self.settings(), orders)
        processed_batch = self._features.last_batch()
        latest_batch = self._orders.last_batch()
        if latest_batch > processed_batch:
            changes = filter_customer_orders(
                self._orders.changes(after=processed_batch)
            )
            affected_customers = materialize(changes.select(CUSTOMER_COL).distinct())
            updated_features = customer_features(orders, settings, affected_customers)
            self._features.apply(
                latest_batch, updated_features, deletes=affected_customers
            )
        if not recency_matches_as_of(self.read(), as_of):
            self._features.replace(with_recency(self.read(), as_of))
        self._settings.write_manifest(settings.at(as_of).to_json())

    def read(self) -> DataFrame:
        """Return the stored features."""
        return self._features.read()


def merge_feed(
    orders: DataFrame, feed: DataFrame, workspace: Workspace, n_batches: int = 1
) -> DataFrame:
    """Create the order table from ``orders`` if needed, merge ``feed`` and return the result."""
    store = OrderStore(workspace)
    store.create(orders)
    for messages in _split_by_time(feed, n_batches):
        store.merge(messages)
    return store.read()


def refresh_features(
    orders: DataFrame,
    feed: DataFrame,
    settings: FeatureSettings,
    as_of: date,
    workspace: Workspace,
) -> DataFrame:
    """Merge ``feed`` into the order table and refresh the stored features to ``as_of``.

    ``orders`` and ``settings`` are only used to create the two tables on the first run.
    """
    order_store = OrderStore(workspace)
    order_store.create(orders)
    feature_store = FeatureStore(workspace, order_store)
    feature_store.create(settings)
    order_store.merge(feed)
    feature_store.refresh(as_of)
    return feature_store.read()


def _split_by_time(feed: DataFrame, n_batches: int) -> list[DataFrame]:
    """Split the feed into ``n_batches`` equal-width intervals of ``sent_at``."""
    if n_batches == 1:
        return [feed]
    sent_micros = F.unix_micros("sent_at")
    min_micros, max_micros = feed.select(F.min(sent_micros), F.max(sent_micros)).first()
    if min_micros is None:
        return []
    interval = (max_micros - min_micros) // n_batches + 1
    starts = (min_micros + index * interval for index in range(n_batches))
    return [
        feed.filter(sent_micros.between(start, start + interval - 1))
        for start in starts
    ]
