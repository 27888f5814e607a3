"""Each stock's last trade time and last known price, updated incrementally during loads."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmart.operators.rows import semi_join, without
from tickmart.sources.loads import TransactionalTable
from tickmart.sources.scratch import staging


@dataclass(frozen=True)
class LastPrices:
    """One ``basis`` partition of ``table``, summarizing the ``time`` and ``price`` fact columns."""

    table: TransactionalTable
    basis: str
    facts: TransactionalTable
    time: str
    price: str

    def read(self) -> DataFrame:
        """Return ``stock_id``, ``last_trade_at``, and the latest non-null price with its time."""
        return self.table.read([self.basis]).drop("basis")

    def absorb(self, new_facts_df: DataFrame, may_displace: bool = False) -> None:
        """Merge the facts just written by the current load into the summary.

        Older facts are read only for stocks whose last price was overwritten with a null price.
        """
        updates_df = self._as_states(new_facts_df)
        states_df = self.read()
        with staging() as stage:
            if may_displace and self.table.folders([self.basis]):
                update_keys_df = updates_df.selectExpr(
                    "stock_id", "last_trade_at AS priced_at"
                )
                stale_df = stage(
                    semi_join(states_df, update_keys_df, update_keys_df.columns)
                )
                unpriced_df = stale_df.select("stock_id", "last_trade_at")
                states_df = without(states_df, stale_df, ["stock_id"]).unionByName(
                    unpriced_df, True
                )
                for lookback_df in self._look_back(
                    stage(_find_unresolved_stocks(stale_df, updates_df)), stage
                ):
                    states_df = states_df.unionByName(lookback_df)
            merged_df = _aggregate_last_prices(
                states_df.unionByName(updates_df)
            ).withColumn("basis", F.lit(self.basis))
            self.table.replace(merged_df, [self.basis])

    def _look_back(self, stocks_df: DataFrame, stage: Callable) -> Iterator[DataFrame]:
        """Yield the stocks' states over expanding lookback windows until each has a price."""
        for days in expanding_partition_windows(self.facts):
            if stocks_df.isEmpty():
                return
            facts_df = semi_join(self.facts.read(days), stocks_df, ["stock_id"])
            yield (
                states_df := stage(_aggregate_last_prices(self._as_states(facts_df)))
            )
            stocks_df = without(
                stocks_df, states_df.filter("priced_at IS NOT NULL"), ["stock_id"]
            )

    def _as_states(self, facts_df: DataFrame) -> DataFrame:
        return facts_df.selectExpr(
            "stock_id",
            f"CAST({self.time} AS TIMESTAMP_NTZ) AS last_trade_at",
            f"nvl2({self.price}, last_trade_at, NULL) AS priced_at",
            f"{self.price} AS last_close_price",
        )


def expanding_partition_windows(table: TransactionalTable) -> Iterator[list]:
    """Yield the table's latest 1, 2, 4, ... date partitions, ending with all of them."""
    days, window_size = table.partitions(), 1
    while window_size < len(days):
        yield days[-window_size:]
        window_size *= 2
    yield days


def _aggregate_last_prices(states_df: DataFrame) -> DataFrame:
    return states_df.groupBy("stock_id").agg(
        F.max("last_trade_at").alias("last_trade_at"),
        F.max("priced_at").alias("priced_at"),
        F.max_by("last_close_price", "priced_at").alias("last_close_price"),
    )


def _find_unresolved_stocks(stale_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Return the stocks whose updates have no price at least as recent as the stale one."""
    candidates_df = updates_df.selectExpr(
        "stock_id AS offered_id", "priced_at AS offered_at"
    )
    return stale_df.join(
        candidates_df,
        F.expr("offered_id = stock_id AND offered_at >= priced_at"),
        "anti",
    )
