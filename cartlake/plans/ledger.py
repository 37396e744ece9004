"""The order totals ledger, shared by batch and streaming item changes and quantity requests."""

from pyspark.sql import DataFrame

from cartlake.operators import totals
from cartlake.operators.tables import union_by_name
from cartlake.sources.store import Store

POSTINGS_TABLE = "order_postings"


class Ledger:
    """Maintains each order's total as the sum of its postings, never incrementing it in place.

    The ledger is tied to one snapshot of the order items. Reloaded items already include all
    posted changes, so the ledger is reinitialized from them. If only the orders are reloaded, the
    postings are kept and their sums overwrite the loaded totals.
    """

    def __init__(self, store: Store):
        self._store = store
        self.postings = store[POSTINGS_TABLE]
        self._orders = store["shop_orders"]
        self._items = store["shop_order_items"]

    def open(self) -> "Ledger":
        """Initialize all order totals, unless already done since the tables were last loaded."""
        if not self._follows_items():
            self._begin(self._opening())
        elif self.postings.origin() != self._origins():
            self._begin(self.postings.read())
        return self

    def post(self, postings: DataFrame) -> None:
        """Insert new postings and recompute the totals of all orders referenced in the batch.

        Only those orders' buckets are read, so cost scales with the batch rather than the history.
        """

        def insert_missing(existing: DataFrame, incoming: DataFrame) -> DataFrame:
            return union_by_name(
                [existing, incoming.join(existing, totals.POSTING_KEY, "left_anti")]
            )

        if not self._follows_items():
            self._begin(union_by_name([self._opening(), postings.distinct()]))
            return
        self.open().postings.merge(postings.distinct(), "order_id", insert_missing)
        updated_balances = totals.compute_order_balances(
            self.postings.lookup(postings, "order_id")
        )
        self._orders.update(
            updated_balances.select("order_id", "total_amount"), "order_id"
        )

    def balances(self) -> DataFrame:
        """Return each order's opening total, current total and total under the quantity-only rule."""
        ledger_totals = totals.compute_order_balances(self.postings.read()).drop(
            "total_amount"
        )
        orders = self._store.orders.join(ledger_totals, "order_id", "left").fillna(
            0, ledger_totals.columns[1:]
        )
        return orders.select(
            "order_id", "previous_total", "total_amount", "quantity_rule_total"
        )

    def _origins(self) -> str:
        return f"{self._items.origin()} {self._orders.origin()}"

    def _follows_items(self) -> bool:
        return (
            self.postings.exists()
            and self.postings.origin().split()[0] == self._items.origin()
        )

    def _opening(self) -> DataFrame:
        return totals.build_opening_postings(self._items.read())

    def _begin(self, postings: DataFrame) -> None:
        """Write the order totals and then the ledger, which acts as the commit marker."""
        self._orders.rewrite(lambda orders: totals.with_ledger_totals(orders, postings))
        self.postings.replace(postings, origin=self._origins())
