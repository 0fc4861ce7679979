"""The output directory for a job's tables, models and reports."""

import logging
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from earnscope.models.linear import FittedModel, LinearModel
from earnscope.runtime import create_local_df
from earnscope.sources.csv_files import write_csv
from earnscope.workspace import (
    SUCCESS_MARKER_OPTIONS,
    join_path,
    list_committed_dirs,
    new_run_dir,
)

logger = logging.getLogger(__name__)

# A saved model has one row per coefficient; the intercept's term is null.
_MODEL_SCHEMA = "model string, outcome string, term string, coefficient double"


@dataclass(frozen=True)
class Output:
    """Reads and writes named results in a directory accessible to all executors.

    Writing to an existing name overwrites that result, so reruns are idempotent. Other contents
    of the directory are left untouched.
    """

    spark: SparkSession
    folder: str

    @classmethod
    def fresh(cls, spark: SparkSession, job_name: str) -> "Output":
        """Create an output in a new run directory under the session's shared directory."""
        return cls(spark, new_run_dir(spark, job_name))

    def path(self, *parts: str) -> str:
        """Return the path of a result within the output directory."""
        return join_path(self.folder, *parts)

    def has(self, name: str) -> bool:
        """Return whether the named result has been committed."""
        return name in list_committed_dirs(self.spark, self.folder)

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a DataFrame as Parquet and return it read back from storage."""
        df.write.mode("overwrite").options(**SUCCESS_MARKER_OPTIONS).parquet(
            self.path(name)
        )
        logger.info("Wrote %s", self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def read(self, name: str) -> DataFrame:
        """Read the named Parquet table."""
        return self.spark.read.parquet(self.path(name))

    def write_csv(self, name: str, df: DataFrame) -> None:
        """Write a DataFrame as CSV files."""
        write_csv(df, self.path(name), mode="overwrite")
        logger.info("Wrote %s", self.path(name))

    def report(self, name: str, df: DataFrame) -> None:
        """Write a human-readable report as a small number of CSV files under ``reports``."""
        self.write_csv(join_path("reports", name), df.hint("rebalance"))

    def save_models(self, name: str, models: Mapping[str, FittedModel]) -> None:
        """Save linear models as a table of coefficients."""
        rows = [
            (model_name, outcome, term, coefficient)
            for model_name, (outcome, model) in models.items()
            for term, coefficient in [
                (None, model.intercept),
                *model.coefficients.items(),
            ]
        ]
        self.write(name, create_local_df(self.spark, rows, _MODEL_SCHEMA).coalesce(1))

    def load_models(self, name: str) -> dict[str, FittedModel]:
        """Load the models saved by :meth:`save_models`."""
        coefficients_df = self.spark.read.schema(_MODEL_SCHEMA).parquet(self.path(name))
        coefficients_by_model: dict[tuple[str, str], dict] = defaultdict(dict)
        for model_name, outcome, term, coefficient in coefficients_df.collect():
            coefficients_by_model[model_name, outcome][term] = coefficient
        return {
            model_name: FittedModel(
                outcome, LinearModel(coefficients.pop(None), coefficients)
            )
            for (model_name, outcome), coefficients in coefficients_by_model.items()
        }
