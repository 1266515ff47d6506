"""Data-quality reports on the input tables and on where the cutoff job drops rows."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    struct,
    try_divide,
)

from stillshelf.concurrency import run_concurrently
from stillshelf.functions.notes import (
    class_slug,
    normalize_legacy_note,
    is_action,
    is_stock_action,
)
from stillshelf.operators.gaps import is_rapid
from stillshelf.operators.joins import (
    count_rows_per_side,
    is_one_to_one_match,
    join_one_to_one,
)
from stillshelf.operators.profile import profile_tables
from stillshelf.plans import matching
from stillshelf.plans.matching import USER_KEY, DEFAULT_JOB_DATE, MATCH_KEY
from stillshelf.sources.inputs import read_raw_input, read_input
from stillshelf.sources.scratch import materialize

PROFILED_TABLES = (
    "training_rows",
    "presplit_train",
    "presplit_test",
    "published_cutoffs",
)


def table_profile(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = PROFILED_TABLES
) -> DataFrame:
    """Report each table's row count and each column's stored data type and non-null count."""
    return profile_tables(
        {name: read_raw_input(spark, data_dir, name) for name in tables}
    )


def note_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each distinct note and report how training and the cutoff job classify it."""
    note = col("event_note")
    tables = {
        "training_rows": read_input(spark, data_dir, "training_rows"),
        "action_log": read_input(spark, data_dir, "action_log").filter(
            matching.is_answer()
        ),
    }
    note_dfs = [
        df.select(lit(name).alias("table_name"), note) for name, df in tables.items()
    ]
    return (
        reduce(DataFrame.unionByName, note_dfs)
        .groupBy("table_name", note)
        .agg(
            count("*").alias("n_rows"),
            class_slug(normalize_legacy_note(note)).alias("training_class"),
            is_action(note).alias("cutoff_action"),
            is_stock_action(note).cast("int").alias("act_bool"),
        )
    )


def _count_keys(answers: DataFrame, listings: DataFrame) -> DataFrame:
    """Count answers (``left_rows``) and list rows (``right_rows``) per match key."""
    answer_keys = matching.rename_to_list_keys(answers).select(*MATCH_KEY)
    return count_rows_per_side(answer_keys, listings.select(*MATCH_KEY), MATCH_KEY)


def match_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate match keys in the raw log or lists, which would fan out a naive join."""
    answers = read_input(spark, data_dir, "action_log").filter(matching.is_answer())
    listings = read_input(spark, data_dir, "scored_items").filter(
        matching.is_displayed()
    )
    counts = _count_keys(answers, listings)

    def build_side_struct(side: str, count_col: str, other_count_col: str) -> Column:
        return struct(
            lit(side).alias("side"),
            *MATCH_KEY,
            col(count_col).alias("n_rows"),
            col(other_count_col).alias("other_side_rows"),
        )

    sides = array(
        build_side_struct("log", "left_rows", "right_rows"),
        build_side_struct("list", "right_rows", "left_rows"),
    )
    return counts.select(inline(sides)).filter(col("n_rows") > 1)


def match_coverage(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_JOB_DATE
) -> DataFrame:
    """Report each store's answer rate and the number of answers that match no list row."""
    answers, listings = matching.read_clean_log_and_lists(spark, data_dir, as_of)
    key_counts = _count_keys(answers, listings)
    n_listed = F.sum("right_rows")
    n_answers = F.sum("left_rows")
    n_matched = count_if(is_one_to_one_match(MATCH_KEY))
    return (
        key_counts.filter(isnotnull("club_nbr"))
        .groupBy("club_nbr")
        .agg(
            n_listed.alias("listed"),
            n_answers.alias("answers"),
            n_matched.alias("matched"),
            (n_listed - n_matched).alias("unanswered"),
            (n_answers - n_matched).alias("orphan_answers"),
            try_divide(n_matched, n_listed).alias("answer_rate"),
        )
    )


def rapid_click_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the answers logged within seconds of the previous one, per store and user.

    ``n_rapid`` uses the actual elapsed time. ``n_spurious`` uses the cutoff job's rule, which
    ignores whole days in the gap.
    """
    answers = (
        read_input(spark, data_dir, "action_log")
        .filter(matching.is_staff_answer() & isnotnull("club_nbr"))
        .select("log_id", "event_ts", *USER_KEY)
        .distinct()
    )
    gap = col("gap_us")
    return (
        matching.with_click_gaps(answers)
        .groupBy(*USER_KEY)
        .agg(
            count("*").alias("n_events"),
            count_if(is_rapid(gap, ignore_days=False)).alias("n_rapid"),
            count_if(is_rapid(gap)).alias("n_spurious"),
        )
        .withColumn("spurious_share", col("n_spurious") / col("n_events"))
    )


def _count_passing_rows(rows: DataFrame, stages: Mapping[str, Column]) -> DataFrame:
    """Count the rows that satisfy each stage's condition, per store."""
    counts = [count_if(condition).alias(name) for name, condition in stages.items()]
    return rows.groupBy("club_nbr").agg(*counts)


def cutoff_funnel(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_JOB_DATE
) -> DataFrame:
    """Count the rows and stores remaining after each stage of the cutoff job.

    Filter-only stages are counted with flags, so each expensive step runs once for all ten stages.
    """
    log = read_input(spark, data_dir, "action_log")
    lists = read_input(spark, data_dir, "scored_items")
    in_window = matching.in_log_window(as_of)
    staff_filter = in_window & matching.is_staff_answer()
    list_filter = matching.is_displayed() & matching.in_list_window(as_of)
    all_rows, is_valid = lit(True), col("kept")

    def materialize_keys(df: DataFrame, is_excluded: Column) -> DataFrame:
        return materialize(df.select(*MATCH_KEY, (~is_excluded).alias("kept")))

    answers = matching.with_click_gaps(
        matching.latest_answers(log.filter(staff_filter))
    )
    log_keys, list_keys = run_concurrently(
        spark,
        partial(
            materialize_keys,
            matching.rename_to_list_keys(answers),
            is_rapid(col("gap_us")),
        ),
        partial(
            materialize_keys,
            matching.deduplicate_listings(lists.filter(list_filter)),
            matching.is_special(),
        ),
    )
    valid_dfs = (df.filter(is_valid).drop("kept") for df in (log_keys, list_keys))
    matched_df = join_one_to_one(*valid_dfs, MATCH_KEY)

    store_counts = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        [
            _count_passing_rows(
                log,
                {
                    "log_raw": all_rows,
                    "log_window": in_window,
                    "log_staff": staff_filter,
                },
            ),
            _count_passing_rows(
                log_keys, {"log_latest": all_rows, "log_clean": is_valid}
            ),
            _count_passing_rows(
                lists, {"list_raw": all_rows, "list_window": list_filter}
            ),
            _count_passing_rows(
                list_keys, {"list_first": all_rows, "list_clean": is_valid}
            ),
            _count_passing_rows(matched_df, {"matched": all_rows}),
        ],
    )
    stages = [
        struct(
            lit(stage).alias("stage"),
            coalesce(F.sum(stage), lit(0)).alias("n_rows"),
            count_if(isnotnull("club_nbr") & (col(stage) > 0)).alias("n_stores"),
        )
        for stage in store_counts.drop("club_nbr").columns
    ]
    return store_counts.agg(array(*stages).alias("stages")).select(inline("stages"))
