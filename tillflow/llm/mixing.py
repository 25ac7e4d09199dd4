"""Mix data sources into a training curriculum with weights that vary over training."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.llm.prefix_sums import with_prefix_sums
from tillflow.llm.rows import pack_columns, text_or_empty, unpack_columns
from tillflow.scale.joins import lookup_join
from tillflow.session import checkpoint_to_parquet

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Schedule:
    """A source's piecewise linear weight schedule, with evenly spaced knots over progress 0 to 1."""

    weights: tuple[float, ...]

    def __post_init__(self) -> None:
        if len(self.weights) < 2 or min(self.weights) < 0 or not any(self.weights):
            raise ValueError(
                "a schedule needs two or more weights, none negative, one positive"
            )

    @property
    def mean(self) -> float:
        """The mean weight, equal to the integral over the full training run."""
        return (
            sum(left + right for left, right in pairwise(self.weights))
            * self._width
            / 2
        )

    def integral(self, progress: Column) -> Column:
        """Return the area under the schedule up to ``progress``."""
        area = F.lit(0.0)
        for start, weight, slope in self._segments():
            offset = F.least(
                F.greatest(progress - start, F.lit(0.0)), F.lit(self._width)
            )
            area += offset * (weight + offset * slope / 2)
        return area

    def progress_at(self, area: Column) -> Column:
        """Return the earliest progress at which the integral reaches a positive ``area``."""
        cases, cumulative_area = [], 0.0
        for start, weight, slope in self._segments():
            remaining_area = area - cumulative_area
            # This form of the quadratic formula is also valid when the slope is zero.
            final_weight = F.sqrt(
                F.greatest(remaining_area * 2 * slope + weight**2, F.lit(0.0))
            )
            offset = F.try_divide(remaining_area * 2, final_weight + weight)
            cumulative_area += self._width * (weight + self._width * slope / 2)
            cases.append(F.when(area <= cumulative_area, offset + start))
        return F.coalesce(*cases, F.lit(1.0))

    @property
    def _width(self) -> float:
        return 1 / (len(self.weights) - 1)

    def _segments(self) -> Iterator[tuple[float, float, float]]:
        """Yield the start, initial weight and slope of each linear segment."""
        for index, (left, right) in enumerate(pairwise(self.weights)):
            yield index * self._width, left, (right - left) / self._width


# Mean weights are 5, 2 and 1. The highest weight decays, and the lowest ramps up late in training.
SCHEDULES = (Schedule((6, 5, 4)), Schedule((2, 2)), Schedule((0.5, 0.5, 2.5)))


def mix_curriculum(
    documents: DataFrame,
    schedules: Sequence[Schedule] | Mapping[str | None, Schedule] = SCHEDULES,
    budget_share: float = 1.5,
    max_epochs: int = 2,
    seed: int = 0,
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Build a training order with one row per document occurrence, range-sorted by ``position``.

    ``schedules`` is either a mapping by source name, where unlisted sources are not sampled, or a
    sequence assigned round-robin to the sources in code point order, nulls last. The word budget is
    ``budget_share`` times the total word count, split in proportion to the schedules' integrals.
    Each ``target`` is capped at ``max_epochs`` times ``source_size``, and the excess is
    redistributed to the other sources.

    Each source's documents are ordered by a seeded hash, in the same order every epoch. A document
    is scheduled at the ``progress`` where its source's cumulative demand reaches the document's
    midpoint, so a source misses its target by at most half a document. ``position`` is the
    cumulative demand of all sources at that point, in words. ``size`` is a document's word count,
    ``showings`` is its number of occurrences, and ``epoch`` indexes them from 0.

    An unsampled document gets one row at the end, with null epoch, progress and position. Null
    texts and texts without words are never sampled. Long texts are not truncated. Duplicates and
    rows with null IDs count as separate documents, and null is treated as its own source. Empty
    input returns no rows. Output columns overwrite ``carry`` columns of the same name.
    """
    source = F.col("source").cast("string")
    packed_df = pack_columns(
        documents,
        carry,
        unnamed=source.isNull(),
        source=F.coalesce(source, F.lit("")),
        lot=F.xxhash64(F.lit(seed), "doc_id", text_or_empty()),
        size=F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long"),
    )
    ordered_df = with_prefix_sums(packed_df, ["unnamed", "source", "lot"])
    schedule_list = list(
        schedules.values() if isinstance(schedules, Mapping) else schedules
    )
    weight = F.get(F.lit([schedule.mean for schedule in schedule_list]), "schedule")
    sources_df = checkpoint_to_parquet(
        _summarize_sources(ordered_df, schedules).withColumn("weight", weight)
    )
    sources_df = _with_targets(sources_df, budget_share, max_epochs)
    demand_df = (
        sources_df.dropna(subset="schedule")
        .groupBy("schedule")
        .agg(_deterministic_sum("target"))
    )

    midpoint = F.col("size_before") - F.col("source_start") + F.col("size") / 2
    num_epochs = F.ceil(F.try_divide(F.col("target") - midpoint, F.col("source_size")))
    target_fraction = (F.col("epoch") * F.col("source_size") + midpoint) / F.col(
        "target"
    )
    progress_cases = [
        F.when(
            F.col("schedule") == index,
            schedule.progress_at(F.col("met") * schedule.mean),
        )
        for index, schedule in enumerate(schedule_list)
    ]
    position = F.lit(0.0)
    for index, demand in sorted(demand_df.collect()):
        position += schedule_list[index].integral(F.col("progress")) * (
            demand / schedule_list[index].mean
        )

    is_sampled = F.col("showings") > 0
    curriculum_df = (
        lookup_join(ordered_df, sources_df, ["unnamed", "source"], ["rows_before"])
        .withColumn(
            "showings", F.when(F.col("size") > 0, num_epochs).otherwise(0).cast("int")
        )
        .withColumn(
            "epoch",
            F.explode_outer(
                F.when(is_sampled, F.sequence(F.lit(0), F.col("showings") - 1))
            ),
        )
        .withColumn("met", F.when(is_sampled, target_fraction))
        .withColumn("progress", F.when(is_sampled, F.coalesce(*progress_cases)))
        .withColumn("position", F.when(is_sampled, position))
        .orderBy(F.asc_nulls_last("position"), "rows_before")
    )
    return unpack_columns(
        curriculum_df,
        "size",
        "source_size",
        "target",
        "showings",
        "epoch",
        "progress",
        "position",
    )


def training_order(documents: DataFrame, **mix_options: object) -> DataFrame:
    """Return the rows sampled by :func:`mix_curriculum`, in order, with only the input columns."""
    input_cols = {name: F.col(name) for name in ("doc_id", "text", "source")}
    packed_df = pack_columns(documents, documents.columns, **input_cols)
    return unpack_columns(
        mix_curriculum(packed_df, carry=["row"], **mix_options).where(
            F.col("showings") > 0
        )
    )


def _deterministic_sum(value: Column | str) -> Column:
    """Sum doubles as decimals so the result is reproducible regardless of row order."""
    value = F.col(value) if isinstance(value, str) else value
    return F.coalesce(F.sum(value.cast("decimal(38, 18)")).cast("double"), F.lit(0.0))


def _summarize_sources(
    ordered_df: DataFrame, schedules: Sequence[Schedule] | Mapping[str | None, Schedule]
) -> DataFrame:
    """Return one row per source with its word count, start offset and schedule index."""
    if isinstance(schedules, Mapping):
        source_name = F.when(~F.col("unnamed"), F.col("source"))
        schedule_index = F.coalesce(
            *[F.when(source_name.eqNullSafe(key), i) for i, key in enumerate(schedules)]
        )
    else:
        schedule_index = (F.col("rows_before") % len(schedules)).cast("int")
    totals_df = ordered_df.groupBy("unnamed", "source").agg(F.sum("size").alias("size"))
    return with_prefix_sums(totals_df, ["unnamed", "source"]).select(
        "unnamed",
        "source",
        F.col("size").alias("source_size"),
        F.col("size_before").alias("source_start"),
        schedule_index.alias("schedule"),
    )


def _with_targets(
    sources_df: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Allocate each source's ``target`` word count by water-filling.

    Increase the words per unit of weight until the budget is exhausted or every source is capped.
    """
    weight = F.coalesce("weight", F.lit(0.0))
    cap = (F.col("source_size") * max_epochs).cast("double")
    level = 0.0
    while True:
        is_capped = cap <= weight * level
        total_words, capped_words, uncapped_weight = sources_df.agg(
            _deterministic_sum("source_size"),
            _deterministic_sum(F.when(is_capped, cap)),
            _deterministic_sum(F.when(~is_capped, weight)),
        ).first()
        next_level = (
            (total_words * budget_share - capped_words) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources_df.withColumn("target", F.least(cap, weight * level))
        level = next_level
