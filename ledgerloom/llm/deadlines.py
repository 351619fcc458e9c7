"""Parallel earliest-deadline-first scheduling of unit-length jobs (Dekel and Sahni, 1983).

A window of level k is an aligned range of 2 ** k slots. Each window schedules the earliest-deadline jobs among the
backlog from earlier windows and its locally schedulable jobs (those it would schedule with no backlog). A bottom-up
pass therefore finds the locally schedulable jobs of each window, and a top-down pass splits each window's jobs
between its halves until every job has its own slot. This avoids iterating over slots sequentially.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.sources.scratch import materialize

FIRST_LEVELS = 10
FURTHER_LEVELS = 5


def schedule_earliest_deadline_first(
    jobs: DataFrame, n_slots: int, tiebreak_col: str
) -> DataFrame:
    """Add `slot`, as if each slot in turn took the first released job ordered by `deadline`, then `tiebreak_col`.

    A feasible schedule must exist: every job needs a slot with `release <= slot < deadline` and `slot < n_slots`.
    """
    weighted_jobs = jobs.withColumns(
        {"_jobs": F.lit(1).cast("long"), "_bundle": F.lit(False)}
    )
    return _place(weighted_jobs, 0, n_slots.bit_length(), tiebreak_col).select(
        *jobs.columns, "slot"
    )


def _place(
    jobs: DataFrame, low_level: int, root_level: int, tiebreak_col: str
) -> DataFrame:
    """Add `slot`, the start of each job's assigned window at `low_level`. Several levels share one shuffle.

    A job whose release and deadline fall within one window must be scheduled in it. Such jobs are aggregated into
    one bundle row per window, so higher-level tasks hold individual rows only for jobs that cross a window boundary,
    regardless of the schedule's length.
    """
    high_level = min(
        root_level, low_level + (FURTHER_LEVELS if low_level else FIRST_LEVELS)
    )
    flagged_jobs = _flag_locally_schedulable(jobs, low_level, high_level, tiebreak_col)
    window_start = F.shiftleft(F.shiftright("release", high_level), high_level)
    if high_level == root_level:
        return _assign_to_subwindows(
            flagged_jobs.withColumn("slot", window_start),
            low_level,
            high_level,
            tiebreak_col,
        )

    flagged_jobs = materialize(flagged_jobs, "deadlines").rows
    is_contained = F.col("deadline") <= window_start + 2**high_level
    bundles = (
        flagged_jobs.filter(is_contained)
        .groupBy(window_start.alias("release"))
        .agg(F.max("deadline").alias("deadline"), F.sum("_jobs").alias("_jobs"))
        .withColumns(
            {"_bundle": F.lit(True), "_alone": F.lit(2**high_level).cast("long")}
        )
    )
    coarse_schedule = _place(
        flagged_jobs.filter(~is_contained).unionByName(
            bundles, allowMissingColumns=True
        ),
        high_level,
        root_level,
        tiebreak_col,
    )
    assigned_jobs = (
        flagged_jobs.filter(is_contained)
        .withColumn("slot", window_start)
        .unionByName(coarse_schedule.filter("NOT _bundle"))
    )
    return _assign_to_subwindows(assigned_jobs, low_level, high_level, tiebreak_col)


def _flag_locally_schedulable(
    jobs: DataFrame, low_level: int, high_level: int, tiebreak_col: str
) -> DataFrame:
    """Set bit k of `_alone`, up to `high_level`, if the job is locally schedulable in its level-k release window."""
    jobs = jobs.withColumn("_window", F.shiftright("release", high_level)).repartition(
        "_window"
    )
    if low_level == 0:
        jobs = jobs.withColumn(
            "_alone",
            _is_among_most_urgent(F.lit(True), F.col("release"), 1, tiebreak_col).cast(
                "long"
            ),
        )
    for level in range(low_level, high_level):
        in_first_half = ~_is_bit_set("release", level)
        is_schedulable = _is_bit_set("_alone", level)
        # Rank the first half's backlog together with the second half's locally schedulable jobs.
        fits_second_half = _is_among_most_urgent(
            in_first_half != is_schedulable,
            F.shiftright("release", level + 1),
            2**level,
            tiebreak_col,
        )
        level_flag = F.shiftleft(
            ((in_first_half & is_schedulable) | fits_second_half).cast("long"),
            level + 1,
        )
        jobs = jobs.withColumn("_alone", F.col("_alone") + level_flag)
    return jobs.drop("_window")


def _assign_to_subwindows(
    jobs: DataFrame, low_level: int, high_level: int, tiebreak_col: str
) -> DataFrame:
    """Refine `slot` from the start of a window at `high_level` to the start of a subwindow at `low_level`."""
    jobs = jobs.withColumn("_window", F.shiftright("slot", high_level)).repartition(
        "_window"
    )
    release, start = F.col("release"), F.col("slot")
    for level in reversed(range(low_level, high_level)):
        midpoint = start + 2**level
        is_candidate = (release < start) | (
            (release < midpoint) & _is_bit_set("_alone", level)
        )
        jobs = jobs.withColumn(
            "slot",
            F.when(
                _is_among_most_urgent(is_candidate, start, 2**level, tiebreak_col),
                start,
            ).otherwise(midpoint),
        )
    return jobs.drop("_window")


def _is_among_most_urgent(
    is_candidate: Column, partition_key: Column, n_slots: int, tiebreak_col: str
) -> Column:
    """Return whether a job is among the `n_slots` earliest-deadline candidates for its `partition_key`."""
    deadline_window = Window.partitionBy(partition_key, "_window").orderBy(
        "deadline", tiebreak_col
    )
    cumulative_jobs = F.sum(F.when(is_candidate, F.col("_jobs"))).over(
        deadline_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return is_candidate & (cumulative_jobs <= n_slots)


def _is_bit_set(name: str, bit_index: int) -> Column:
    return F.getbit(name, F.lit(bit_index)) == 1
