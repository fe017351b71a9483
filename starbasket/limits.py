"""Tuning limits that control how work is partitioned. They do not affect results.

Each limit is a Spark config setting, so it can be tuned per cluster without code changes, for example
``--conf spark.starbasket.taskCells=8000000``.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Limit:
    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Join keys with more rows than this are salted across multiple tasks.
HOT_KEY_ROWS = Limit("spark.starbasket.hotKeyRows", 100_000)

# Baskets with more items than this are split into segments and probed instead of expanded.
MAX_BASKET_ITEMS = Limit("spark.starbasket.basketItems", 512)

# Maximum item occurrences that one task mines in memory. Larger subproblems are split by Spark.
MAX_TASK_CELLS = Limit("spark.starbasket.taskCells", 2_000_000)

# Item occurrences that a task processes per step. Smaller subproblems are batched up to this size.
MAX_STEP_CELLS = Limit("spark.starbasket.stepCells", 100_000)

# Maximum number of items for which each task counts pairs in a square matrix of 8-byte cells.
MAX_MATRIX_ITEMS = Limit("spark.starbasket.matrixItems", 4_096)

# Items per tile. A task intersects two tiles as bitmaps, using a square matrix of 4-byte cells.
TILE_ITEMS = Limit("spark.starbasket.tileItems", 1_024)

# Maximum size of a broadcast Bloom filter. Its effective capacity is one key per two bytes.
FILTER_BYTES = Limit("spark.starbasket.filterBytes", 64 * 2**20)

# Number of most frequent words to broadcast when the full vocabulary is too large to broadcast.
COMMON_WORDS = Limit("spark.starbasket.commonWords", 100_000)

# Approximate maximum rows per bucket of a stored table. A single-key lookup reads one bucket per directory.
BUCKET_ROWS = Limit("spark.starbasket.bucketRows", 1_000_000)

# Stored input bytes per task for high fan-out operations, such as exploding texts into words.
EXPANDED_BYTES = Limit("spark.starbasket.expandedBytes", 4 * 2**20)

# Approximate JSON report bytes rendered per task. On mounted storage, tasks also merge the parts of larger outputs.
REPORT_PART_BYTES = Limit("spark.starbasket.reportPartBytes", 32 * 2**20)

# Files per micro-batch when a stream processes a backlog, so an interruption loses at most one batch of work.
FILES_PER_BATCH = Limit("spark.starbasket.filesPerBatch", 10_000)

# Interval at which a stream polls for new files. If 0, the stream returns once it has caught up.
POLL_SECONDS = Limit("spark.starbasket.pollSeconds", 0)


def get_step_cells(spark: SparkSession) -> int:
    """Return the per-step cell limit, capped at the per-task limit."""
    return min(MAX_STEP_CELLS.of(spark), MAX_TASK_CELLS.of(spark))


def require_at_least(minimum: int, **arguments: int) -> None:
    """Raise a ``ValueError`` naming the first argument below ``minimum``, before any Spark work starts."""
    for name, value in arguments.items():
        if value < minimum:
            raise ValueError(f"{name} must be at least {minimum}, got {value}")
