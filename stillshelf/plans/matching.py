"""Clean the staff action log and the scored lists, and join each answer to its list row."""

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc, col, date_add, desc, when

from stillshelf.functions.dates import local_date, local_time, utc_midnight
from stillshelf.functions.notes import is_action
from stillshelf.functions.text import is_staff_name
from stillshelf.operators.dedup import asc_nulls_last, first_per_key
from stillshelf.operators.gaps import (
    RAPID_SECONDS,
    gap_micros,
    is_rapid,
    with_previous_time,
    with_previous_time_single_sort,
)
from stillshelf.operators.gathering import gather_by
from stillshelf.operators.joins import join_one_to_one, join_stored_one_to_one
from stillshelf.sources.inputs import read_input
from stillshelf.sources.outputs import Outputs

# Default as-of date. Jobs never read the system clock, so every run is reproducible.
DEFAULT_JOB_DATE = date(2024, 5, 3)
WINDOW_DAYS = 56

SEGMENTS = ("nosales", "cancelled")
USER_KEY = ("club_nbr", "event_user")
# The log's item_nbr identifies the item and corresponds to old_nbr in the lists.
ANSWER_KEY = ("ds_uuid", "club_nbr", "item_nbr")
MATCH_KEY = ("uuid", "club_nbr", "old_nbr")
LIST_KEY = ("run_date", "club_nbr", "old_nbr")


def is_answer() -> Column:
    """Whether a log event is a root-cause answer rather than a scan or a list-open event."""
    return col("event_txt") == "root_cause"


def is_staff_answer() -> Column:
    """Whether a log event is an answer submitted by a staff member."""
    return is_answer() & is_staff_name(col("event_user"))


def in_log_window(as_of: date, until: date | None = None) -> Column:
    """Match events from midnight UTC eight weeks before ``as_of`` to midnight UTC one day before it.

    With ``until``, cover the windows of all job dates from ``as_of`` through ``until``.
    """
    start = as_of - timedelta(days=WINDOW_DAYS)
    end = (until or as_of) - timedelta(days=1)
    return col("event_ts").between(utc_midnight(start), utc_midnight(end))


def is_displayed() -> Column:
    """Whether a list row was shown to staff."""
    return col("display_ind") == "Display"


def is_special() -> Column:
    """Whether an item is listed regardless of its score, making it uninformative for cutoffs."""
    return col("special_item").eqNullSafe(1)


def is_cancelled() -> Column:
    """Whether a list row is for a cancelled item; an unknown report type counts as no-sales."""
    return col("report_type").eqNullSafe("C")


def segment(cancelled: Column) -> Column:
    """Return a list row's segment, which determines which of the store's two cutoffs applies."""
    return when(cancelled, "cancelled").otherwise("nosales")


def in_list_window(as_of: date, until: date | None = None) -> Column:
    """Match the log window shifted back one day, since staff work a list the day after its run.

    With ``until``, cover the windows of all job dates from ``as_of`` through ``until``.
    """
    start = as_of - timedelta(days=WINDOW_DAYS + 1)
    end = (until or as_of) - timedelta(days=2)
    return col("run_date").between(start, end)


def latest_answers(answers: DataFrame) -> DataFrame:
    """Keep the latest answer for each listed item, so corrections supersede earlier answers."""
    return first_per_key(answers, ANSWER_KEY, [desc("event_ts"), asc("log_id")])


def with_click_gaps(answers: DataFrame, gathered: bool = False) -> DataFrame:
    """Add ``previous_ts`` and ``gap_us``, based on the user's previous answer in the same store.

    Set ``gathered`` if each store's answers are already in a single partition.
    """
    with_previous = with_previous_time_single_sort if gathered else with_previous_time
    lagged = with_previous(answers, USER_KEY, "event_ts", "log_id")
    return lagged.withColumn("gap_us", gap_micros("event_ts"))


def drop_rapid_clicks(
    answers: DataFrame,
    rapid_seconds: int = RAPID_SECONDS,
    ignore_days: bool = True,
    gathered: bool = False,
) -> DataFrame:
    """Drop answers submitted too soon after the previous one for the shelf to have been checked."""
    with_gaps = with_click_gaps(answers, gathered)
    return with_gaps.filter(~is_rapid(col("gap_us"), rapid_seconds, ignore_days))


def clean_log(
    log: DataFrame,
    as_of: date,
    rapid_seconds: int = RAPID_SECONDS,
    ignore_days: bool = True,
    gathered: bool = False,
) -> DataFrame:
    """Return the latest staff answer per listed item in the window, excluding rapid clicks."""
    answers = latest_answers(log.filter(in_log_window(as_of) & is_staff_answer()))
    return drop_rapid_clicks(answers, rapid_seconds, ignore_days, gathered).select(
        "log_id",
        "event_ts",
        local_time(col("event_ts")).alias("central_ts"),
        local_date(col("event_ts")).alias("central_dt"),
        "event_user",
        *ANSWER_KEY,
        "event_note",
        "gap_us",
    )


def clean_log_by_store(log: DataFrame, as_of: date) -> DataFrame:
    """Compute ``clean_log`` with a single shuffle; only skewed stores need additional shuffles."""
    answers = log.filter(in_log_window(as_of) & is_answer())
    (non_skewed,), *skewed = gather_by([answers], "club_nbr")
    cleaned_skewed = [clean_log(events, as_of) for (events,) in skewed]
    return reduce(
        DataFrame.unionByName,
        cleaned_skewed,
        clean_log(non_skewed, as_of, gathered=True),
    )


def deduplicate_listings(lists: DataFrame) -> DataFrame:
    """Keep the row from the earliest scoring run for each store, item and day."""
    order = asc_nulls_last(
        "uuid", "item_nbr", "raw_score", "special_item", "report_type"
    )
    return first_per_key(lists, LIST_KEY, order)


def clean_lists(lists: DataFrame, as_of: date, until: date | None = None) -> DataFrame:
    """Return the deduplicated, displayed list rows in the window, excluding special items."""
    listings = deduplicate_listings(
        lists.filter(is_displayed() & in_list_window(as_of, until))
    )
    return listings.filter(~is_special()).select(
        *LIST_KEY,
        "item_nbr",
        "uuid",
        "raw_score",
        "special_item",
        "report_type",
        date_add("run_date", 1).alias("actual_date"),
    )


def rename_to_list_keys(answers: DataFrame) -> DataFrame:
    """Rename the answers' join key columns to match the lists."""
    return answers.withColumnsRenamed(dict(zip(ANSWER_KEY, MATCH_KEY)))


def match_answers(
    answers: DataFrame, listings: DataFrame, stored: bool = False
) -> DataFrame:
    """Join each answer to its list row's score; fail on duplicate join keys on either side.

    With ``stored`` tables, keys are validated in a separate pass, which makes the join cheaper.
    """
    join = join_stored_one_to_one if stored else join_one_to_one
    # Derive flags first so plans that don't need notes can prune the text and hash instead of sort.
    joined = join(
        rename_to_list_keys(answers).withColumn("action", is_action(col("event_note"))),
        listings.select(
            *MATCH_KEY, "run_date", "raw_score", is_cancelled().alias("cancelled")
        ),
        MATCH_KEY,
    )
    return joined.select(
        "log_id",
        *MATCH_KEY,
        "run_date",
        "central_dt",
        "event_note",
        "raw_score",
        segment(col("cancelled")).alias("segment"),
        "action",
    )


def read_clean_log_and_lists(
    spark: SparkSession, data_dir: str, as_of: date
) -> tuple[DataFrame, DataFrame]:
    """Return the clean log and clean lists for a job date as lazy plans over the input tables."""
    return (
        clean_log(read_input(spark, data_dir, "action_log"), as_of),
        clean_lists(read_input(spark, data_dir, "scored_items"), as_of),
    )


def read_matches(spark: SparkSession, data_dir: str, as_of: date) -> DataFrame:
    """Return the matches for a job date as a single lazy plan over the input tables."""
    return match_answers(*read_clean_log_and_lists(spark, data_dir, as_of))


def clean_action_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_JOB_DATE,
) -> DataFrame:
    """Write the last eight weeks of valid staff answers to ``clean_log``."""
    answers = clean_log(read_input(spark, data_dir, "action_log"), as_of)
    return Outputs(spark, output_dir).table("clean_log").replace(answers)


def clean_scored_items(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_JOB_DATE,
) -> DataFrame:
    """Write the list rows eligible for matching with staff answers to ``clean_lists``."""
    listings = clean_lists(read_input(spark, data_dir, "scored_items"), as_of)
    return Outputs(spark, output_dir).table("clean_lists").replace(listings)


def matched_actions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_JOB_DATE,
) -> DataFrame:
    """Write answered list rows with their action label to ``matches``, partitioned by segment."""
    matches = read_matches(spark, data_dir, as_of)
    return Outputs(spark, output_dir).table("matches", per="segment").replace(matches)
