"""Minimum support thresholds for frequent patterns."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starbasket.limits import require_at_least


@dataclass(frozen=True)
class Threshold:
    """Minimum support: a pattern must occur in at least ``support`` baskets.

    Baskets may also be divided into parts (chunks, years, length classes) by a zero-based ``part``
    column on the edges. ``per_part`` then holds each part's minimum support, a pattern must meet it
    in at least one part, and results include the per-part counts as ``supports``.
    """

    support: int
    per_part: tuple[int, ...] = ()

    def __post_init__(self) -> None:
        require_at_least(1, support=self.support)

    @classmethod
    def of(cls, threshold: "int | Threshold") -> "Threshold":
        return threshold if isinstance(threshold, Threshold) else cls(threshold)

    @classmethod
    def in_any_part(cls, *per_part: int) -> "Threshold":
        return cls(min(per_part), per_part)

    @property
    def part_columns(self) -> list[str]:
        return ["part"] if self.per_part else []

    @property
    def count_columns(self) -> list[str]:
        return ["support", "supports"] if self.per_part else ["support"]

    def counts(self) -> list[Column]:
        """Return the aggregate expressions for ``count_columns``. Each input row represents ``weight`` baskets."""
        agg_exprs = [F.expr("sum(weight) AS support")]
        if self.per_part:
            part_sums = ", ".join(
                f"sum(if(part = {part}, weight, 0))"
                for part in range(len(self.per_part))
            )
            agg_exprs.append(F.expr(f"array({part_sums}) AS supports"))
        return agg_exprs

    def counts_as_rows(self) -> Column:
        """Convert counts back to weighted rows, so that they can be re-aggregated with more baskets."""
        return F.expr(
            "posexplode(supports) AS (part, weight)"
            if self.per_part
            else "support AS weight"
        )

    def parts_reached(self) -> Column:
        """Count the parts in which a pattern meets that part's minimum support."""
        indicators = (
            f"int(supports[{part}] >= {min_support})"
            for part, min_support in enumerate(self.per_part)
        )
        return F.expr(" + ".join(indicators))

    def frequent(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Count the support of each pattern identified by ``keys`` and keep those that meet the threshold."""
        patterns = (
            df.groupBy(*keys).agg(*self.counts()).filter(f"support >= {self.support}")
        )
        return patterns.filter(self.parts_reached() > 0) if self.per_part else patterns
