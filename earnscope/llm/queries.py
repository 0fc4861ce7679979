"""Queries that apply each operator, with production settings, to a table in a data directory.

Every function takes a Spark session and the data directory. All except packing return one row per
input row. Queries that write files use a new subdirectory of the session's shared directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earnscope.llm import settings
from earnscope.llm.decontamination import build_contamination_report, find_leaks
from earnscope.llm.embeddings import find_near_duplicate_vectors
from earnscope.llm.infilling import fill_in_middle, restore_original_text
from earnscope.llm.language import fit_language_model, identify_languages
from earnscope.llm.lines import remove_repeated_lines
from earnscope.llm.mixing import plan_mix, prose_weight, round_robin_weights
from earnscope.llm.packing import pack_documents, unpack_pieces
from earnscope.llm.sharding import assign_shards
from earnscope.llm.simhash import near_duplicate_groups
from earnscope.llm.substrings import remove_repeated_substrings
from earnscope.llm.token_store import write_token_store
from earnscope.llm.warc import read_pages, write_warc
from earnscope.sources.tables import read_table
from earnscope.workspace import new_run_dir, release


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The ``held_out`` quarter is excluded from training."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", is_held_out)
    model = fit_language_model(docs.filter(~F.col("held_out")))
    columns = ["doc_id", "held_out", "lang_pred", "score", "margin", "ambiguous"]
    return identify_languages(docs, model).select(columns)


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated substrings of at least 400 bytes; return the removed spans and cleaned text.

    The digest is computed on the raw remaining bytes. In ``text``, a character split by a removal
    becomes U+FFFD. ``has_repeated_passage`` flags repeats of more than 50 words, including those
    too short to be removed.
    """
    docs = read_table(spark, data_dir, "documents")
    passage_pattern = rf"\A\s*+(?:\S++\s++){{{settings.PASSAGE_WORDS}}}\S"
    has_passage = F.exists(
        "repeats", lambda x: x.bytes.cast("string").rlike(passage_pattern)
    )
    return remove_repeated_substrings(
        docs, report_length=settings.PASSAGE_BYTES
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        has_passage.alias("has_repeated_passage"),
        "spans",
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document any three-line sequence that occurs earlier in the corpus."""
    return remove_repeated_lines(read_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which benchmark items, if any, each document contains."""
    docs = read_table(spark, data_dir, "documents")
    return build_contamination_report(
        docs, find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, keeping identical texts adjacent.

    ``law`` names the sharding strategy, which here balances by bytes. Adding a shard moves every
    boundary under this strategy, so ``grown_shard`` is always null.
    """
    docs = read_table(spark, data_dir, "documents")
    return assign_shards(docs, settings.NUM_SHARDS, group=F.col("text")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbour count at cosine similarity 0.95, its group and its keep flag.

    ``lowest_recall`` is the minimum recall measured by the search audits, repeated on every row.
    """
    groups, audits = find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings")
    )
    (min_recall,) = audits.agg(F.min("recall")).first()
    release(audits)
    return groups.withColumn("lowest_recall", F.lit(min_recall).cast("double"))


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as token ids and return checksums read back through the index."""
    docs = read_table(spark, data_dir, "documents")
    output_dir = new_run_dir(spark, "tokens")
    store = write_token_store(
        docs, output_dir, settings.get_tokenizer_path(), settings.EOS_TOKEN_ID
    )
    return store.checksums(spark)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that each document contributes to the training mix."""
    docs = read_table(spark, data_dir, "documents")
    plan = plan_mix(
        docs, round_robin_weights(settings.SOURCE_WEIGHTS), prose_weight(F.col("text"))
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages as WARC files, then read them back and return each record's metadata."""
    output_dir = new_run_dir(spark, "archives")
    write_warc(read_table(spark, data_dir, "pages"), output_dir)
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return read_pages(spark, output_dir).select(columns)


def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle split, with output and round-trip digests."""
    return fill_in_middle(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restore_original_text(F.col("output"), F.col("form")), 256).alias(
            "restored_sha256"
        ),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into 2,048-token sequences; return each piece's position and checksum."""
    docs = read_table(spark, data_dir, "documents")
    tokenizer_path = settings.get_tokenizer_path()
    sequences = pack_documents(
        docs, tokenizer_path, settings.EOS_TOKEN_ID, pad_powers_of_two=False
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return unpack_pieces(sequences).select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )
