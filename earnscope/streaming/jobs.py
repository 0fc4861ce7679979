"""Streaming jobs that maintain the survey, its missing rates, predictions and income gaps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from earnscope.functions.columns import utc_date
from earnscope.jobs.linear import MODELS, income_prediction, store_models
from earnscope.operators.gaps import (
    CELL_TOTAL_COLUMNS,
    aggregate_cell_totals,
    gaps_from_cells,
)
from earnscope.operators.profile import count_missing
from earnscope.sources.output import Output
from earnscope.streaming.corrections import build_changelog
from earnscope.streaming.feed import MESSAGE_ORDER, FeedJob
from earnscope.streaming.keyed_table import KeyedTable, latest_per_key
from earnscope.study.codebook import (
    ANSWER_SCHEMA,
    ANSWER_COLUMNS,
    INCOME,
    KEY,
    filter_comparable_rows,
    is_woman,
    select_survey_columns,
)
from earnscope.workspace import checkpoint, release


class SurveyUpsert(FeedJob):
    """Upserts the latest message for each interview into the survey."""

    def __init__(self, survey: DataFrame, output: Output) -> None:
        super().__init__(output)
        self._survey = select_survey_columns(survey)
        schema = (
            f"{KEY} bigint, edited_at timestamp, message_id bigint, {ANSWER_SCHEMA}"
        )
        table_dir = output.path("current_survey")
        self._table = KeyedTable(output.spark, table_dir, schema, [KEY], MESSAGE_ORDER)

    def result(self) -> DataFrame:
        return self._table.read().select(KEY, "message_id", *ANSWER_COLUMNS)

    def _writer(self, feed_df: DataFrame) -> DataStreamWriter:
        # The initial rows have null version columns, so any message supersedes them.
        null_version_exprs = [
            "timestamp(NULL) AS edited_at",
            "bigint(NULL) AS message_id",
        ]
        self._table.start_from(self._survey.selectExpr("*", *null_version_exprs))
        return feed_df.writeStream.foreachBatch(self._apply)

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        messages_df = batch_df.select(KEY, *MESSAGE_ORDER, *ANSWER_COLUMNS)
        self._table.upsert(latest_per_key(messages_df, [KEY], MESSAGE_ORDER), batch_id)


class MissingRateMonitor(FeedJob):
    """Tracks each answer's missing rate per edit date, over deduplicated messages."""

    def __init__(self, output: Output) -> None:
        super().__init__(output)
        self._table = KeyedTable(
            output.spark,
            output.path("missing_rates"),
            "edit_date date, field string, n_messages bigint, n_missing bigint,"
            " missing_share double",
            ["edit_date", "field"],
        )

    def result(self) -> DataFrame:
        return self._table.read()

    def _writer(self, feed_df: DataFrame) -> DataStreamWriter:
        dated_df = feed_df.withColumn(
            "edit_date", utc_date(F.coalesce("edited_at", "received_at"))
        )
        rates_df = (
            count_missing(
                dated_df.dropDuplicates(["message_id"]), ANSWER_COLUMNS, ["edit_date"]
            )
            .withColumnRenamed("n_rows", "n_messages")
            .withColumn("missing_share", F.col("n_missing") / F.col("n_messages"))
        )
        return rates_df.writeStream.outputMode("update").foreachBatch(
            self._table.upsert
        )


class IncomeScorer(FeedJob):
    """Predicts income for each distinct message with a log-income model fitted and saved once."""

    def __init__(self, survey: DataFrame, output: Output) -> None:
        super().__init__(output)
        self._survey = survey

    def result(self) -> DataFrame:
        schema = f"message_id bigint, {KEY} bigint, prediction double"
        return self.output.spark.read.schema(schema).parquet(self.output.path("scores"))

    def _writer(self, feed_df: DataFrame) -> DataStreamWriter:
        if not self.output.has(MODELS):
            store_models(self._survey, self.output)
        prediction = income_prediction(self.output.load_models(MODELS).get("ols_log"))
        scores_df = feed_df.select("message_id", KEY, prediction.alias("prediction"))
        writer = scores_df.dropDuplicates(["message_id"]).writeStream
        return writer.format("parquet").option("path", self.output.path("scores"))


class IncomeGapTracker(FeedJob):
    """Tracks women's log-income gap per occupation group, adjusted for education and work status.

    Each micro-batch adds new record versions to their cell totals and retracts the superseded
    versions held in Spark's keyed state, so no interview table is scanned. A batch only reads
    the totals written by earlier batches, which makes replays idempotent.
    """

    CELL = ("occrecode", "educcat", "wrkstat")

    def __init__(self, output: Output) -> None:
        super().__init__(output)
        self._cells = KeyedTable(
            output.spark,
            output.path("gap_cells"),
            "occrecode string, educcat string, wrkstat string, n_group bigint, n_others bigint,"
            " sum_group decimal(38, 15), sum_others decimal(38, 15)",
            self.CELL,
        )
        self._gaps = KeyedTable(
            output.spark,
            output.path("gaps"),
            "occrecode string, n_women bigint, n_others bigint, adjusted_gap double",
            ["occrecode"],
        )

    def result(self) -> DataFrame:
        return self._gaps.read().filter("n_women + n_others > 0")

    def _writer(self, feed_df: DataFrame) -> DataStreamWriter:
        columns = [INCOME, "occ10", "gender", *self.CELL]
        changelog_df = build_changelog(
            feed_df, KEY, *map(F.col, MESSAGE_ORDER), columns
        )
        return changelog_df.writeStream.foreachBatch(self._apply)

    def _apply(self, changelog_df: DataFrame, batch_id: int) -> None:
        # Decimal sums are exact, so retractions leave no rounding error.
        log_income = F.log(INCOME).cast("decimal(18, 15)")
        comparable_df = filter_comparable_rows(changelog_df, self.CELL)
        delta_df = checkpoint(
            aggregate_cell_totals(
                comparable_df, self.CELL, is_woman(), log_income, F.col("times")
            )
        )
        totals_df = (
            self._cells.read(batch_id, keys=delta_df)
            .unionByName(delta_df)
            .groupBy(*self.CELL)
            .agg(*(F.sum(name).alias(name) for name in CELL_TOTAL_COLUMNS))
        )
        upserted_df = self._cells.upsert(totals_df, batch_id)
        release(delta_df)
        cells_df = self._cells.read(batch_id + 1).join(
            upserted_df, "occrecode", "left_semi"
        )
        gaps_df = gaps_from_cells(cells_df, ["occrecode"]).withColumnRenamed(
            "n_group", "n_women"
        )
        self._gaps.upsert(gaps_df.drop("n_cells", "raw_gap"), batch_id)
