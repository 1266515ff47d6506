"""Update the published cutoffs incrementally as answers stream in, instead of once a week."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull
from pyspark.sql.streaming import StreamingQuery

from stillshelf.functions.notes import is_action
from stillshelf.operators.clustered import ClusteredTable
from stillshelf.operators.joins import (
    broadcast_if_small,
    join_null_safe,
    require_unique,
)
from stillshelf.operators.merge import build_daily_range_filter
from stillshelf.plans import matching
from stillshelf.plans.cutoffs import to_published_schema, segment_cutoffs
from stillshelf.plans.matching import ANSWER_KEY, DEFAULT_JOB_DATE, MATCH_KEY
from stillshelf.sources.inputs import read_input
from stillshelf.sources.outputs import Outputs
from stillshelf.sources.scratch import materialize, scratch_scope
from stillshelf.streaming.answers import answer_date, get_latest_answer_updates
from stillshelf.streaming.keyed import merge_updates
from stillshelf.streaming.runtime import replay_input

_STORE_SORT_COLUMNS = ("club_nbr", "ds_uuid", "item_nbr")


def _get_scores_by_answer_key(lists_df: DataFrame, as_of: date) -> DataFrame:
    """Return the scores of the cleaned list rows, with join keys renamed to match the action log."""
    key_cols = [
        col(list_col).alias(log_col) for list_col, log_col in zip(MATCH_KEY, ANSWER_KEY)
    ]
    segment = matching.segment(matching.is_cancelled()).alias("segment")
    return matching.clean_lists(lists_df, as_of).select(*key_cols, "raw_score", segment)


def _compute_cutoffs(answers_df: DataFrame) -> DataFrame:
    latest_df = matching.latest_answers(answers_df)
    # Drop unmatched answers last, since they can still make the next answer a rapid click.
    matched_df = matching.drop_rapid_clicks(latest_df).filter(isnotnull("segment"))
    return to_published_schema(segment_cutoffs(matched_df))


def start_store_cutoffs(
    log_df: DataFrame,
    lists_df: DataFrame,
    outputs: Outputs,
    as_of: date,
    interval: str | None = None,
) -> StreamingQuery:
    """After each batch, publish the cutoffs the ``as_of`` job would compute from the events so far.

    ``lists_df`` is static, so each answer is joined to its score once, on arrival. An answer only
    affects its own store, so only stores with a new latest answer are read and recalibrated. A
    store with no remaining nosales match is removed from the published table. Superseded answers
    stay in storage and are deduplicated on read, so corrections do not rewrite files.
    """
    name = f"store_cutoffs/{as_of}"
    state_path = outputs.path(f"state/{name}")
    published = outputs.published_cutoffs
    scores = ClusteredTable(
        outputs.spark, f"{state_path}/scores", as_of, _STORE_SORT_COLUMNS
    )
    history = ClusteredTable(
        outputs.spark, f"{state_path}/answers", as_of, _STORE_SORT_COLUMNS
    )
    if not history.stored.exists():
        with scratch_scope():
            list_scores_df = materialize(_get_scores_by_answer_key(lists_df, as_of))
            require_unique(list_scores_df, ANSWER_KEY)
            scores.replace(list_scores_df)

    def update_cutoffs(updates_df: DataFrame) -> None:
        batch = updates_df.drop("batch", "rival_dates")
        stores_df = broadcast_if_small(materialize(batch.select("club_nbr").distinct()))
        scores_df = scores.read_matching(stores_df).filter(
            build_daily_range_filter(batch, "ds_uuid", answer_date())
        )
        history.append(
            materialize(join_null_safe(batch, scores_df, ANSWER_KEY, "left"))
        )
        if published.notes().get("stream") == name:
            changed_df = _compute_cutoffs(history.read_matching(stores_df))
            cutoffs_df = (
                published.read()
                .join(stores_df, "club_nbr", "left_anti")
                .unionByName(changed_df)
            )
        else:
            # Cutoffs published by another job are based on different events, so recompute them all.
            cutoffs_df = _compute_cutoffs(history.read())
        published.replace(cutoffs_df, stream=name)

    action = is_action(col("event_note")).alias("action")
    answers_df = log_df.filter(
        matching.in_log_window(as_of) & matching.is_staff_answer()
    ).select("log_id", "event_ts", "event_user", *ANSWER_KEY, action)
    return merge_updates(
        get_latest_answer_updates(answers_df),
        update_cutoffs,
        history,
        outputs,
        name,
        interval,
    )


def stream_store_cutoffs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_JOB_DATE,
) -> DataFrame:
    """Replay the action log through the cutoff stream and return the published table."""
    outputs = Outputs(spark, output_dir)
    lists_df = read_input(spark, data_dir, "scored_items")
    log_df = replay_input(outputs, data_dir, "action_log")
    start_store_cutoffs(log_df, lists_df, outputs, as_of).awaitTermination()
    return outputs.published_cutoffs.read()
