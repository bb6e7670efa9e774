"""Batch jobs that write their results to named tables under an output directory."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poolpulse.functions.columns import aliased_columns, quoted
from poolpulse.ml import matrix
from poolpulse.ml.categories import CategoryForest
from poolpulse.ml.evaluation import EvaluationReport, tune_and_evaluate
from poolpulse.ml.forest import Forest, ForestSettings
from poolpulse.ml.scaling import Scaling
from poolpulse.ml.trees.model import load_forest
from poolpulse.ml.tuning import QUICK_GRID
from poolpulse.operators import activity, labels
from poolpulse.operators.ordered import with_distributed_row_numbers
from poolpulse.plans.stages import LABELLED_COLUMNS, PipelineStages
from poolpulse.scratch import ScratchTable, materialize
from poolpulse.session import run_concurrently
from poolpulse.sources import inference
from poolpulse.sources.csv_exports import (
    read_as_table,
    read_csv,
    read_exports,
    write_csv,
)
from poolpulse.sources.files import create_file, glob
from poolpulse.sources.tables import EXPORTED_TABLES, create_small_dataframe


def write_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], output_dir: str
) -> None:
    """Write each table as Parquet to `<output_dir>/<name>`, overwriting existing output."""

    def write(name: str) -> None:
        tables[name].write.parquet(f"{output_dir}/{name}", mode="overwrite")

    run_concurrently(spark, write, tables)


def replace_table(df: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Overwrite the Parquet table at `<output_dir>/<name>` and read it back."""
    write_tables(df.sparkSession, {name: df}, output_dir)
    return df.sparkSession.read.schema(df.schema).parquet(f"{output_dir}/{name}")


def load_with_inferred_schema(
    spark: SparkSession, input_dir: str, export_names: Sequence[str], output_dir: str
) -> DataFrame:
    """Load each `<input_dir>/<export_name>.csv` into a table with an inferred schema.

    Overwrites `<output_dir>/<export_name>`. Returns the column profiles of all exports.
    """

    def load_export(export_name: str) -> list[tuple]:
        raw_df = read_csv(spark, f"{input_dir}/{export_name}.csv", {})
        profiles = inference.profile_columns(raw_df)
        typed_df = inference.cast_columns(
            raw_df, inference.get_inferred_types(profiles)
        )
        write_tables(spark, {export_name: typed_df}, output_dir)
        return [(export_name, *profile) for profile in profiles]

    profiles = chain.from_iterable(run_concurrently(spark, load_export, export_names))
    return create_small_dataframe(
        spark, profiles, f"export_name string, {inference.PROFILE_SCHEMA}"
    )


def load_regional_exports(
    spark: SparkSession,
    paths: Sequence[str],
    table_name: str,
    output_dir: str,
    *,
    strict: bool = False,
) -> DataFrame:
    """Union CSV exports of one table that differ in date order, separators and line endings.

    Each row is tagged with `export_no` (its export's index in `paths`) and the date orders detected
    in that export. `<output_dir>/<table_name>` is overwritten only after all exports have been read
    successfully. In `strict` mode, an ambiguous timestamp column raises an error.
    """

    def stage_export(index: int) -> ScratchTable:
        df = read_as_table(
            spark, paths[index], table_name, strict_times=strict, with_orders=True
        )
        return ScratchTable(df.withColumn("export_no", F.lit(index)))

    staged_exports = run_concurrently(spark, stage_export, range(len(paths)))
    export_dfs = (export.rows for export in staged_exports)
    combined_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), export_dfs
    )
    stored_df = replace_table(combined_df, output_dir, table_name)
    for export in staged_exports:
        export.discard()
    return stored_df


def quarantine_violations(violations: DataFrame, output_dir: str, strict: bool) -> None:
    """Write `violations`. In `strict` mode, raise on the first violation before writing."""
    if strict:
        labels.require_no_violations(violations)
    violations.write.parquet(f"{output_dir}/violations", mode="overwrite")


def add_features(
    stages: PipelineStages, output_dir: str, *, strict: bool = False
) -> DataFrame:
    """Report users with a non-positive payment gap, then return the feature rows."""
    quarantine_violations(
        labels.violations(stages.histories, ("payment_gap",)), output_dir, strict
    )
    return stages.featured


def write_labels(
    stages: PipelineStages, output_dir: str, *, strict: bool = False
) -> DataFrame:
    """Write `violations` and `labelled.csv`, then read the labelled table back.

    The CSV also includes the source columns of each user's first feature row.
    """
    _export_labels(stages, output_dir, strict)
    return read_labels(stages.users.sparkSession, output_dir)


def _export_labels(
    stages: PipelineStages, output_dir: str, strict: bool = False
) -> None:
    quarantine_violations(stages.violations, output_dir, strict)
    labelled_df = stages.labelled.select(*LABELLED_COLUMNS, "lb_id")
    wide_df = labels.with_source_columns(
        labelled_df, stages.users, stages.payments, stages.invitations, stages.pools
    )
    wide_df = wide_df.select(
        *map(quoted, dict.fromkeys([*LABELLED_COLUMNS, *wide_df.columns]))
    )
    write_csv(wide_df, f"{output_dir}/labelled.csv", mode="overwrite")


def read_labels(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the labelled table written by `write_labels`, without the source columns."""
    return read_csv(spark, f"{output_dir}/labelled.csv", LABELLED_COLUMNS).select(
        *LABELLED_COLUMNS
    )


def next_model_path(spark: SparkSession, output_dir: str) -> str:
    """Return the next `<output_dir>/models/<version>` path, so no saved model is overwritten."""
    names = [path.rsplit("/", 1)[1] for path in glob(spark, f"{output_dir}/models/*")]
    version = max((int(name) + 1 for name in names if name.isdecimal()), default=0)
    return f"{output_dir}/models/{version:06d}"


def write_evaluation(
    stages: PipelineStages,
    output_dir: str,
    candidates: Sequence[ForestSettings] = QUICK_GRID,
    model_path: str | None = None,
) -> EvaluationReport:
    """Tune and evaluate the forest, then write the report tables and `class_balance`."""
    forest, report = tune_and_evaluate(stages.rows_for_fitting(folds=True), candidates)
    if model_path:
        forest.save(model_path)
    tables = {
        "class_balance": matrix.compute_class_balance(stages.labelled),
        **report._asdict(),
    }
    write_tables(stages.users.sparkSession, tables, output_dir)
    return report


def run_engagement(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    cohort_bound: int | None = None,
    *,
    strict: bool = False,
    strict_times: bool = False,
    one_per_sign_in: bool = True,
    candidates: Sequence[ForestSettings] = QUICK_GRID,
) -> DataFrame:
    """Run the pipeline end to end, from four CSV exports to labels, scores and model evaluation.

    The exports are fully parsed once up front, so a missing column or malformed value fails the run
    before it writes any output. Tables are always overwritten, so an interrupted run is safe to
    retry; `is_complete` checks whether the directory holds the complete output of a single run.
    Returns the labelled users with their scores, which are null for users excluded from the model.
    """
    *tables, pools = read_exports(
        spark, input_dir, EXPORTED_TABLES, strict_times=strict_times, stored=True
    )
    stages = PipelineStages(
        *activity.filter_cohort(*tables, cohort_bound),
        pools,
        one_per_sign_in=one_per_sign_in,
    )
    if strict:
        labels.require_no_violations(stages.violations)

    run_id = str(len(glob(spark, f"{output_dir}/_runs/*.started"))).zfill(6)
    create_file(spark, f"{output_dir}/_runs/{run_id}.started")
    _export_labels(stages, output_dir)
    report = write_evaluation(
        stages, output_dir, candidates, next_model_path(spark, output_dir)
    )
    create_file(spark, f"{output_dir}/_runs/{run_id}.succeeded")
    scored_df = stages.labelled.join(report.scores.drop("label"), "user_id", "left")
    return scored_df.select("*", *aliased_columns(in_model="score IS NOT NULL"))


def is_complete(spark: SparkSession, output_dir: str) -> bool:
    """Return whether the last `run_engagement` call that wrote to `output_dir` succeeded."""
    markers = glob(spark, f"{output_dir}/_runs/*")
    return bool(markers) and markers[-1].endswith(".succeeded")


def fit_on_established(stages: PipelineStages, model_path: str) -> None:
    """Fit a scaler and forest, excluding recent sign-ups, and save the model to a new path."""
    established_df = stages.rows_by_recency.where("NOT is_new")
    train_df = matrix.repartition_deterministically(
        established_df, established_df.count()
    )
    Forest.fit(train_df, Scaling.fit(train_df, matrix.FEATURES)).save(model_path)


def fit_with_learnt_categories(stages: PipelineStages, model_path: str) -> None:
    """Like `fit_on_established`, but one-hot encode the established labelled users' categories."""
    labelled_df = matrix.with_new_user_flag(stages.labelled, stages.horizon)
    established_df = stages.rows_by_recency.where("NOT is_new")
    train_df = matrix.repartition_deterministically(
        established_df, established_df.count()
    )
    CategoryForest.learn(labelled_df.where("NOT is_new"), train_df).save(model_path)


def get_or_fit_model(stages: PipelineStages, output_dir: str) -> str:
    """Return the path of the pinned model in `output_dir`, fitting and saving it on first use."""
    spark = stages.users.sparkSession
    if markers := glob(spark, f"{output_dir}/models/*/_STANDING"):
        return markers[0].removesuffix("/_STANDING")
    model_path = next_model_path(spark, output_dir)
    fit_on_established(stages, model_path)
    create_file(spark, f"{model_path}/_STANDING")
    return model_path


def score_new_users(
    stages: PipelineStages, model_path: str, output_dir: str
) -> DataFrame:
    """Score recent sign-ups with a saved forest, then overwrite and return `new_user_scores`.

    `risk_rank` 1 is the user least likely to stay engaged.
    """
    forest = load_forest(stages.users.sparkSession, model_path)
    predictions_df = forest.score(stages.rows_by_recency.where("is_new"))
    scores_df = predictions_df.selectExpr(
        "user_id", "date_in AS signed_up_at", "score", "prediction"
    )
    ranked_df = with_distributed_row_numbers(
        materialize(scores_df), [], ["score", "user_id"], "risk_rank"
    )
    return replace_table(ranked_df, output_dir, "new_user_scores")
