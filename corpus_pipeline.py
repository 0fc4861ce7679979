"""Convert the documents in a data directory into token files for training.

Each stage takes the Spark session, the previous stage's output and the data directory. Every stage
except the last returns documents with the schema unchanged.

The first stage drops null and empty texts. Each stage handles those, long texts, null or duplicate
ids and duplicate rows as documented by its underlying operator. Extra columns pass through, and
empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earnscope.llm import settings
from earnscope.llm.decontamination import drop_contaminated, find_leaks
from earnscope.llm.language import drop_unidentified, fit_language_model
from earnscope.llm.mixing import apply_mix, plan_mix, prose_weight, round_robin_weights
from earnscope.llm.simhash import drop_near_duplicates
from earnscope.llm.token_store import write_token_store
from earnscope.runtime import build_session
from earnscope.sources.output import Output
from earnscope.sources.tables import read_table
from earnscope.workspace import clean_up_shuffle_files, new_run_dir


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the labels; drop texts with no letters or no clear language."""
    return drop_unidentified(docs, fit_language_model(docs))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping the smallest id in each cluster.

    Documents are linked if the SimHashes of their 3-word shingles are within Hamming distance 2.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the data directory's benchmark table."""
    return drop_contaminated(
        docs, find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights; a document appears once per time it is sampled."""
    plan = plan_mix(
        docs, round_robin_weights(settings.SOURCE_WEIGHTS), prose_weight(F.col("text"))
    )
    return apply_mix(docs, plan)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write a token store and return its read-back checksums, with its path in ``store``."""
    store_dir = new_run_dir(spark, "tokens")
    store = write_token_store(
        docs, store_dir, settings.get_tokenizer_path(), settings.EOS_TOKEN_ID
    )
    return store.checksums(spark).withColumn("store", F.lit(store_dir))


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_dedup", keep_one_of_near_duplicates),
    ("decontamination", keep_uncontaminated),
    ("source_mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Run the stages in order, each reading the materialized output of the previous one.

    Results are written to ``folder``, or to a new directory if none is given. Stages already
    completed there by an earlier run are skipped, so use a new directory for new data.
    """
    output = Output(spark, folder) if folder else Output.fresh(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not output.has(name):
            output.write(name, stage(spark, docs, sf_dir))
            clean_up_shuffle_files(spark)
        docs = output.read(name)
    return docs


def main() -> None:
    """Run the pipeline from the command line and print the document and token counts."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "--output", help="folder for the stages' results; resumes from them"
    )
    args = parser.parse_args()
    by_store = run(build_session(), args.data_dir, args.output).groupBy("store")
    totals = by_store.agg(
        F.count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
    )
    totals.show(truncate=False)


if __name__ == "__main__":
    main()
