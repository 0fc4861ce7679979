"""Run the jobs and queries of the income study."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from earnscope.jobs import (
    deliveries,
    intake,
    linear,
    method_comparison,
    nonlinear,
    preparation,
    stored_trees,
    study,
)
from earnscope.jobs.education_products import fit_education_interaction_models
from earnscope.jobs.support_vectors import linear_svr
from earnscope.models.formulas import FormulaError, compute_formula_coefficients
from earnscope.operators.clean import MissingColumnsError
from earnscope.plans import named_queries
from earnscope.runtime import build_session
from earnscope.sources.csv_records import UnbalancedQuotesError
from earnscope.sources.output import Output
from earnscope.sources.tables import FILE_FORMATS, read_survey
from earnscope.streaming import jobs as streams
from earnscope.streaming.feed import read_feed
from earnscope.study.settings import (
    ALL_TREE_MODELS,
    FULL_BUDGETS,
    TREE_MODELS,
    get_trial_budgets,
)

RESULT_TABLE_NAME = "result"

# Invalid-input errors, for which a message is more helpful than a traceback.
_INPUT_ERRORS = (
    FormulaError,
    MissingColumnsError,
    UnbalancedQuotesError,
    stored_trees.IncompleteStoreError,
)


def _parse_setting(text: str) -> tuple[str, float]:
    name, _, value = text.partition("=")
    return name, int(value) if value.isdigit() else float(value)


_OPTIONS = {
    "name": {
        "choices": sorted(named_queries()),
        "metavar": "NAME",
        "help": "see `list`",
    },
    "job": {"choices": ["upsert", "missing-rates", "score", "income-gap"]},
    "--data-dir": {"required": True, "help": "folder of the study's Parquet tables"},
    "--lines": {"required": True, "help": "delivered CSV text files"},
    "--survey": {"required": True, "help": "the raw survey"},
    "--test": {
        "required": True,
        "help": "a second raw survey, prepared like the first",
    },
    "--model": {
        "required": True,
        "help": "the output folder of `store-model` or `store-trees`",
    },
    "--table": {"required": True, "help": "any Parquet table"},
    "--formula": {
        "required": True,
        "nargs": "+",
        "help": "such as 'pay ~ . + gender * age'",
    },
    "--feed": {
        "required": True,
        "help": "folder in which messages arrive as Parquet files",
    },
    "--base": {
        "help": "the raw survey that `upsert` starts from and `score` learns from"
    },
    "--format": {
        "choices": FILE_FORMATS,
        "default": "parquet",
        "help": "format of the surveys",
    },
    "--prepared": {
        "action": "store_true",
        "help": "the surveys are stored feature tables",
    },
    "--full": {
        "action": "store_true",
        "help": "take all trials or sweeps, not the routine few",
    },
    "--models": {
        "nargs": "+",
        "choices": list(ALL_TREE_MODELS),
        "default": list(TREE_MODELS),
    },
    "--set": {
        "nargs": "+",
        "type": _parse_setting,
        "default": [],
        "help": "such as max_leaves=8 l2=0.3",
    },
    "--seconds": {"type": float, "help": "cancel the search after this time"},
    "--patience": {
        "type": int,
        "help": "cancel a model's search after this many idle trials",
    },
    "--every": {
        "help": "keep running, with a batch at this interval, such as '1 minute'"
    },
}
_LIMIT_OPTIONS = ("--seconds", "--patience")


class Commands:
    """CLI handlers, one per subcommand. A returned DataFrame is saved as ``result`` and shown."""

    OPTIONS = {
        "query": ["name", "--data-dir"],
        "load": ["--lines"],
        "export": ["--survey", "--format"],
        "snapshot": ["--survey", "--format"],
        "prepare": ["--survey", "--format"],
        "prepare-test": ["--survey", "--test", "--format"],
        "prepare-quantiles": ["--survey", "--format"],
        "compare-imputations": ["--survey", "--format", "--full"],
        "baselines": ["--survey", "--format", "--prepared"],
        "penalised": ["--survey", "--format", "--prepared"],
        "products": ["--survey", "--test", "--format", "--prepared"],
        "svr": ["--survey", "--format", "--prepared"],
        "tune": ["--survey", "--format", "--prepared", "--full"],
        "search": [
            "--survey",
            "--format",
            "--prepared",
            "--models",
            "--full",
            *_LIMIT_OPTIONS,
        ],
        "grow": ["--survey", "--format", "--prepared", "--models", "--set"],
        "formula": ["--table", "--formula"],
        "score": ["--survey", "--test", "--format"],
        "study": ["--survey", "--format", "--full"],
        "store-model": ["--survey", "--format"],
        "score-lines": ["--lines", "--model"],
        "store-trees": ["--survey", "--format", "--prepared", "--models", "--full"],
        "score-trees": ["--survey", "--format", "--model"],
        "follow": ["job", "--feed", "--base", "--format", "--every"],
    }

    def __init__(self, spark: SparkSession, args: argparse.Namespace) -> None:
        self.spark = spark
        self.args = args
        self.output = Output(spark, args.output)

    def query(self) -> DataFrame:
        """Run a named query against a data directory."""
        return named_queries()[self.args.name](self.spark, self.args.data_dir)

    def load(self) -> None:
        """Parse incoming CSV files into typed columns and quarantine malformed lines."""
        intake.load_lines(self._lines(), self.output)

    def export(self) -> None:
        """Write the survey as CSV files."""
        intake.export_csv(self._survey(), self.output)

    def snapshot(self) -> DataFrame:
        """Save the survey with indicator columns, using three strategies for missing incomes."""
        return intake.snapshot_indicators(self._survey(), self.output)

    def prepare(self) -> None:
        """Clean, impute and encode the survey into a feature table."""
        preparation.prepare_training_table(self._survey(), self.output)

    def prepare_test(self) -> None:
        """Prepare a test survey using the training survey, matching its feature table schema."""
        preparation.prepare_test_table(
            self._survey(), self._survey("test"), self.output
        )

    def prepare_quantiles(self) -> None:
        """Build the narrower feature table with quantile bins."""
        preparation.prepare_quantile_table(self._survey(), self.output)

    def compare_imputations(self) -> DataFrame:
        """Compare the values imputed by five imputation methods."""
        sweeps = (
            method_comparison.FULL_SWEEPS
            if self.args.full
            else method_comparison.QUICK_SWEEPS
        )
        return method_comparison.compare_methods(self._survey(), sweeps)

    def baselines(self) -> DataFrame:
        """Fit and validate the three least-squares models."""
        return linear.baseline_regressions(self._table(), self.output)

    def penalised(self) -> DataFrame:
        """Tune and validate the lasso, ridge and elastic net models."""
        return linear.penalised_regressions(self._table())

    def products(self) -> DataFrame:
        """Fit least-squares models with education interactions and evaluate on a test survey."""
        return fit_education_interaction_models(
            self._table(), self._table("test"), self.output
        )

    def svr(self) -> DataFrame:
        """Tune and validate the linear support-vector regression."""
        return linear_svr(self._table())

    def tune(self) -> DataFrame:
        """Tune the tree and additive models' hyperparameters, resuming from completed trials."""
        return nonlinear.tune_models(self._table(), self.output, self._budgets())

    def search(self) -> DataFrame:
        """Run the remaining tree model trials, with an optional timeout and early stopping."""
        budgets = self._budgets()
        limits = (self.args.seconds, self.args.patience)
        return nonlinear.resume_tuning(self._table(), self.output, budgets, *limits)

    def grow(self) -> DataFrame:
        """Fit tree models with a leaf limit, regularising the boosted ones, and list every node."""
        overrides = dict(self.args.set)
        return nonlinear.export_tree_nodes(
            self._table(), self.args.models, self.output, **overrides
        )

    def formula(self) -> DataFrame:
        """Fit least-squares models specified as formulas and list their coefficients."""
        return compute_formula_coefficients(
            self.spark.read.parquet(self.args.table), self.args.formula
        )

    def score(self) -> DataFrame:
        """Fit five linear models on the survey and evaluate them on a test survey."""
        return study.score_second_survey(
            self._survey(), self._survey("test"), self.output
        )

    def study(self) -> DataFrame:
        """Run the full study and rank its models, resuming from a completed feature table."""
        return study.run_study(self._survey(), self.output, self._budgets())

    def store_model(self) -> None:
        """Save the additive model with the artifacts needed to impute new survey responses."""
        deliveries.store_scoring_model(self._survey(), self.output)

    def score_lines(self) -> None:
        """Predict income for each survey response in incoming CSV files using a saved model."""
        lines_with_id = self._lines().selectExpr(
            "monotonically_increasing_id() AS line_id", "*"
        )
        lines = self.output.write("lines", lines_with_id)
        deliveries.score_lines(lines, Output(self.spark, self.args.model), self.output)

    def store_trees(self) -> DataFrame:
        """Tune tree models and save the best of each with its encoding; resumes saved trials."""
        return stored_trees.store_tuned_trees(
            self._table(), self.output, self._budgets()
        )

    def score_trees(self) -> None:
        """Predict every respondent's income with each saved tree model, without refitting."""
        model_store = Output(self.spark, self.args.model)
        stored_trees.score_with_stored_trees(self._survey(), model_store, self.output)

    def follow(self) -> None:
        """Run a streaming job that applies new feed messages to a saved result."""
        job = {
            "upsert": lambda: streams.SurveyUpsert(self._survey("base"), self.output),
            "missing-rates": lambda: streams.MissingRateMonitor(self.output),
            "score": lambda: streams.IncomeScorer(self._survey("base"), self.output),
            "income-gap": lambda: streams.IncomeGapTracker(self.output),
        }[self.args.job]()
        feed = read_feed(self.spark, self.args.feed)
        if self.args.every:
            job.start(feed, processingTime=self.args.every).awaitTermination()
        else:
            job.catch_up(feed).show()

    def _lines(self) -> DataFrame:
        text_df = self.spark.read.text(self.args.lines)
        return text_df.selectExpr("_metadata.file_name", "value AS line_text")

    def _survey(self, option: str = "survey") -> DataFrame:
        path = getattr(self.args, option)
        if path is None:
            raise SystemExit(f"This command needs --{option}.")
        return read_survey(self.spark, path, self.args.format)

    def _table(self, option: str = "survey") -> DataFrame:
        if not self.args.prepared:
            return self._survey(option)
        path = getattr(self.args, option)
        return preparation.read_feature_table(self.spark, path, self.args.format)

    def _budgets(self) -> dict[str, int]:
        return get_trial_budgets(
            getattr(self.args, "models", FULL_BUDGETS), self.args.full
        )


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, building a Spark session if ``spark`` is not provided."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in sorted(named_queries().items()):
            print(f"{name:28}{query.__doc__}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("earnscope").setLevel(logging.INFO)
    commands = Commands(spark or build_session(), args)
    try:
        result = args.run(commands)
    except _INPUT_ERRORS as error:
        raise SystemExit(str(error)) from error
    if result is not None:
        commands.output.write(RESULT_TABLE_NAME, result).show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("earnscope", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the ready-made queries.")
    for name, options in Commands.OPTIONS.items():
        handler = getattr(Commands, name.replace("-", "_"))
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
        subparser.add_argument(
            "--output", required=True, help="folder for results and reports"
        )
    return parser
