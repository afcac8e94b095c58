"""Apply change feed messages to stored tables.

A collision's versions are ordered by ``published_at``, then ``message_id``, and a message is
applied only if it is newer than the stored version. Updates are therefore idempotent: messages may
be duplicated, arrive late or be batched arbitrarily, and an interrupted update can be rerun.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.operators.counting import sum_by
from crashlens.operators.joins import KeySet
from crashlens.operators.ranking import get_latest_per_key
from crashlens.sources.stored import KeyedTable, VersionedTable

KEY_COLUMN = "collision_id"
VERSION_COLUMNS = ("published_at", "message_id")


def get_latest_messages(messages: DataFrame) -> DataFrame:
    """Return the latest message for each collision."""
    return get_latest_per_key(messages, KEY_COLUMN, VERSION_COLUMNS)


def _filter_newer_messages(latest_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Keep messages with a new key or newer version, adding the stored row as ``stored``."""
    stored_df = stored_df.select(
        KEY_COLUMN, F.struct(*stored_df.columns).alias("stored")
    )
    stored_version = F.struct(*(F.col(f"stored.{name}") for name in VERSION_COLUMNS))
    return latest_df.join(stored_df, KEY_COLUMN, "left").filter(
        F.isnull("stored.message_id") | (F.struct(*VERSION_COLUMNS) > stored_version)
    )


def _initial_version() -> dict[str, Column]:
    """Return the null version columns for register records, which sort before any message."""
    dtypes = ("timestamp_ntz", "bigint")
    return {
        name: F.lit(None).cast(dtype) for name, dtype in zip(VERSION_COLUMNS, dtypes)
    }


class MergedRegister:
    """A stored copy of the register into which new and amended collisions are upserted.

    Each row records its source message, if any, and its ``outcome``: 'kept', 'updated' or
    'inserted'. A merge reads only the affected ID ranges and writes only the changed rows.
    """

    def __init__(self, register: DataFrame, folder: str):
        self.table = KeyedTable(register.sparkSession, folder, KEY_COLUMN)
        if not self.table.exists():
            self.table.replace(
                register.withColumns(_initial_version() | {"outcome": F.lit("kept")})
            )

    def merge(self, messages: DataFrame) -> None:
        """Upsert ``messages`` into the table in a single commit."""
        stored_df = self.table.lookup(
            KeySet(messages, KEY_COLUMN), [*VERSION_COLUMNS, "outcome"]
        )
        in_register = F.col("stored.outcome") != "inserted"
        changes_df = _filter_newer_messages(
            get_latest_messages(messages), stored_df
        ).withColumn("outcome", F.when(in_register, "updated").otherwise("inserted"))
        self.table.upsert(changes_df.drop("stored"))
        self.table.compact()

    def read(self) -> DataFrame:
        """Return the current version of every collision."""
        return self.table.read()


class IncrementalCounts:
    """Stored collision counts per cell, updated incrementally as amendments arrive.

    ``place`` adds a ``cell`` column to raw records: a struct of the grouping keys, or null for
    excluded records. A narrow ledger table holds each collision's version and cell, so the register
    is read only once, for the initial load. An update first commits changes to the ledger and then
    applies their deltas to the counts, which record the sequence number of the last ledger write
    they include. Deltas left pending by an interrupted run are applied by the next update.
    """

    MEASURES = ("old_count", "removed", "added")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        place: Callable[[DataFrame], DataFrame],
        register: DataFrame | None = None,
    ):
        self.place = place
        self.ledger = KeyedTable(spark, f"{folder}/ledger", KEY_COLUMN)
        self.counts = VersionedTable(spark, f"{folder}/counts")
        if register is not None and not self.counts.exists():
            self._start_from(register)

    def update(self, messages: DataFrame) -> None:
        """Update the counts for the new and amended collisions in ``messages``."""
        self.ledger.upsert(self._changes(messages))
        self._count_pending_moves()
        self.ledger.compact()

    def read(self) -> DataFrame:
        """Return the counts per cell, with ``new_count = old_count - removed + added``."""
        new_count = F.col("old_count") - F.col("removed") + F.col("added")
        return self.counts.read().withColumn("new_count", new_count)

    def _start_from(self, register: DataFrame) -> None:
        if not self.ledger.exists():
            initial_df = (
                self.place(register)
                .dropna(subset="cell")
                .withColumns(_initial_version())
            )
            self.ledger.replace(
                self._ledger_rows(initial_df, F.when(F.lit(False), F.col("cell")))
            )
        self.counts.replace(
            self._summed(self.ledger.read(), [self._move("cell", old_count=1)])
        )

    def _changes(self, messages: DataFrame) -> DataFrame:
        latest_df = get_latest_messages(
            self.place(messages).select(KEY_COLUMN, *VERSION_COLUMNS, "cell")
        )
        if not self.ledger.exists():
            return self._ledger_rows(latest_df, F.when(F.lit(False), F.col("cell")))
        changes_df = _filter_newer_messages(
            latest_df,
            self.ledger.lookup(
                KeySet(messages, KEY_COLUMN), [*VERSION_COLUMNS, "cell"]
            ),
        )
        return self._ledger_rows(
            changes_df, F.col("stored.cell"), F.isnull("stored.message_id")
        )

    def _ledger_rows(
        self, df: DataFrame, previous_cell: Column, from_register: Column | bool = False
    ) -> DataFrame:
        """Build ledger rows, storing the previous cell as ``last_cell`` or ``register_cell``."""
        from_register = F.lit(from_register)
        return df.select(
            KEY_COLUMN,
            *VERSION_COLUMNS,
            "cell",
            F.when(~from_register, previous_cell).alias("last_cell"),
            F.when(from_register, previous_cell).alias("register_cell"),
        )

    def _count_pending_moves(self) -> None:
        last_applied = self.counts.last_number()
        deltas = [
            self._move("cell", added=1),
            self._move("last_cell", added=-1),
            self._move("register_cell", removed=1),
        ]
        counts = self._summed(self.ledger.changes_after(last_applied), deltas)
        if last_applied >= 0:
            keys = [name for name in counts.columns if name not in self.MEASURES]
            counts = sum_by(counts.unionByName(self.counts.read()), keys, self.MEASURES)
        is_nonempty = (F.col("old_count") > 0) | (F.col("added") > 0)
        self.counts.replace(counts.filter(is_nonempty), self.ledger.last_number())

    def _move(self, cell_col: str, **increments: int) -> Column:
        measures = (
            F.lit(increments.get(name, 0)).alias(name) for name in self.MEASURES
        )
        return F.struct(F.col(cell_col).alias("cell"), *measures)

    def _summed(self, df: DataFrame, deltas: Sequence[Column]) -> DataFrame:
        deltas_df = df.select(F.inline(F.array(*deltas))).filter(F.isnotnull("cell"))
        keys = [f"cell.{name}" for name in deltas_df.schema["cell"].dataType.names]
        return sum_by(deltas_df, keys, self.MEASURES)
