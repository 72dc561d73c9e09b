"""Window functions over an entity's timeline that avoid putting its full history in one partition.

A timeline is split into *blocks* of a fixed number of slots, and window functions run per block.
Each window partition is therefore bounded by the block size, regardless of the entity's reading
volume or history length.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

# One day of 2-minute windows.
BLOCK_SLOTS = 720


def block_index(position: Column, block_size: int = BLOCK_SLOTS) -> Column:
    """Return the index of the block containing ``position``. The position must not be null."""
    # coalesce makes the column non-nullable, so a join on it adds no null filter to one side. Both
    # sides then keep identical subplans, which Spark computes only once.
    return F.coalesce(F.floor(position / block_size), F.lit(0))


class Timeline:
    """Bounded lookback and lookahead over rows that are unique by ``keys`` and ``slot``.

    ``split`` replicates rows near a block boundary into the adjacent block, so every row can access
    the ``back`` preceding and ``ahead`` following slots. ``rejoin`` drops the replicas. The rows
    stay partitioned by ``keys`` and ``block``, so grouping by those columns needs no shuffle.
    """

    def __init__(
        self, *keys: str, back: int = 0, ahead: int = 0, block_slots: int | None = None
    ):
        self.keys = keys
        self.back = back
        self.ahead = ahead
        self.block_slots = block_slots or max(BLOCK_SLOTS, back + ahead)

    @property
    def order(self) -> WindowSpec:
        """Window spec partitioned by ``keys`` and ``block``, and ordered by ``slot``."""
        return Window.partitionBy(*self.keys, "block").orderBy("slot")

    def split(self, rows: DataFrame, partitions: int | None = None) -> DataFrame:
        """Add ``block``, replicate each row into every block that needs it, and repartition."""
        first = block_index(F.col("slot") - self.ahead, self.block_slots)
        last = block_index(F.col("slot") + self.back, self.block_slots)
        block = F.explode(F.sequence(first, last)) if self.back or self.ahead else first
        blocked = rows.withColumn("block", block)
        keys = (*self.keys, "block")
        return (
            blocked.repartition(partitions, *keys)
            if partitions
            else blocked.repartition(*keys)
        )

    def rejoin(self, rows: DataFrame) -> DataFrame:
        """Drop the replicas added by ``split``, keeping each row only in its own block."""
        return rows.filter(
            F.col("block") == block_index(F.col("slot"), self.block_slots)
        )

    def annotate(self, rows: DataFrame, **columns: Column) -> DataFrame:
        """Add window-function columns in order. Later columns may reference earlier ones."""
        rows = self.split(rows)
        for name, column in columns.items():
            rows = rows.withColumn(name, column)
        return self.rejoin(rows)

    def between(self, start: int, end: int) -> WindowSpec:
        """Return the range frame from slot offset ``start`` to ``end``; negative is earlier."""
        return self.order.rangeBetween(start, end)

    def count(self, flag: Column | str, start: int, end: int) -> Column:
        """Count the rows from slot offset ``start`` to ``end`` where ``flag`` is true."""
        return F.count_if(flag).over(self.between(start, end))

    def at(self, offset: int, value: Column | str) -> Column:
        """Return ``value`` at a slot offset, or null if that slot or any in between is missing."""
        is_contiguous = (
            F.lead("slot", offset).over(self.order) == F.col("slot") + offset
        )
        return F.when(is_contiguous, F.lead(value, offset).over(self.order))


def scan_blocks(
    summaries: DataFrame,
    keys: Sequence[str],
    initial_state: Column,
    step: Callable[[Column, Column], Column],
    max_distance: int = 1,
) -> DataFrame:
    """Compute an exclusive prefix scan across blocks, given one ``summary`` row per block.

    ``step(state, summary)`` returns the state after a block. The result contains ``keys``,
    ``block`` and ``carried``, the state at the start of that block. A block index more than
    ``max_distance`` past the previous one starts a new session and resets the state. Each group
    therefore collects one small value per block of a single session, regardless of how much data
    the blocks contain or how widely clock errors spread them.
    """
    by_block = Window.partitionBy(*keys).orderBy("block")
    is_new_session = F.col("block") - F.lag("block").over(by_block) > max_distance
    sorted_blocks = F.array_sort(F.collect_list(F.struct("block", "summary")))
    states = F.aggregate(
        "blocks",
        F.array(initial_state),
        lambda acc, block: F.array_append(
            acc, step(F.element_at(acc, -1), block["summary"])
        ),
    )
    return (
        summaries.withColumn("stay", F.count_if(is_new_session).over(by_block))
        .groupBy(*keys, "stay")
        .agg(sorted_blocks.alias("blocks"))
        .select(
            *keys,
            F.col("blocks.block"),
            F.slice(states, 1, F.size("blocks")).alias("carried"),
        )
        .select(*keys, F.inline(F.arrays_zip("block", "carried")))
    )
