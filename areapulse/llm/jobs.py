"""Corpus jobs: each applies one operator to a whole table of a data folder."""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from areapulse.llm.common import documents, held_out, read_corpus_table, text_crc32, tokenizer_file
from areapulse.llm.decontamination import find_contained_items
from areapulse.llm.hard_negatives import mine_hard_negatives
from areapulse.llm.language import identify_languages, learn_languages
from areapulse.llm.license_scan import NOTICES, scan_licenses
from areapulse.llm.packing import pack_items, token_pieces
from areapulse.llm.quality_classifier import learn_quality, score_quality
from areapulse.llm.quality_rules import RULES, passes, text_measures
from areapulse.llm.sharding import rendezvous_shard, with_slots
from areapulse.llm.simhash import near_duplicate_groups
from areapulse.llm.token_counts import count_tokens
from areapulse.llm.token_store import read_tokens, write_tokens
from areapulse.llm.url_filter import judge_urls, read_filter_list, site_rule
from areapulse.llm.whitening import whiten
from areapulse.session import state_dir

SHARDS = 40
RECORD_OVERHEAD_BYTES = 16
SEQUENCE_TOKENS = 2048
CONTEXT_TOKENS = 4096
DUPLICATE_SHINGLE = 3
DUPLICATE_BITS = 2
GOOD_QUALITY = 0.7
#: Wordings that grant a licence by name; each of their places in a text is counted.
LICENSE_GRANTS = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
COMPONENTS = 4
#: One row in so many is an anchor that hard negatives are mined for.
ANCHOR_EVERY = 50
SITE_RULES = [
    site_rule("org/", "allow"),
    site_rule("example.org/es/", "block"),
    site_rule("example.org/en/1", "block"),
    site_rule("com/fr/", "allow"),
    site_rule("com/de/", "block"),
]


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard, slot in the shard and size of every document, and its shard if there were one more.

    Size is the text's UTF-8 length plus a fixed record overhead; a null text has no bytes.
    """
    rows = documents(spark, data_dir).select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + RECORD_OVERHEAD_BYTES).cast("long").alias("size"),
        text_crc32(F.col("text")).alias("text_crc32"),
        F.lit("key").alias("law"),
        rendezvous_shard(F.col("doc_id"), [1.0] * SHARDS).alias("shard"),
        rendezvous_shard(F.col("doc_id"), [1.0] * (SHARDS + 1)).alias("grown_shard"),
    )
    return with_slots(rows, "shard").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )


def pack_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of every document lies in training sequences of 2048 tokens."""
    return packed_pieces(documents(spark, data_dir), tokenizer_dir)


def packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``docs`` cut into pieces of byte-level tokens and packed into sequences of 2048 tokens."""
    with open(tokenizer_file("byte_bpe_50k.json", tokenizer_dir), encoding="utf-8") as f:
        pieces = token_pieces(docs, f.read(), SEQUENCE_TOKENS, end_id=0)
    return pack_items(pieces, "length", SEQUENCE_TOKENS)


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document, from shingles of three words and two differing bits."""
    return near_duplicates(documents(spark, data_dir))


def near_duplicates(docs: DataFrame) -> DataFrame:
    groups = near_duplicate_groups(docs, DUPLICATE_SHINGLE, DUPLICATE_BITS)
    return groups.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def count_document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it is too long for a context of 4096 tokens."""
    with open(tokenizer_file("piece_bpe_32k.model", tokenizer_dir), "rb") as f:
        counts = count_tokens(documents(spark, data_dir), f.read())
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def judge_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text measures of every document and whether the quality rules keep it.

    Short and repetitive texts fail before the table of ratios is asked.
    """
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return text_measures(documents(spark, data_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & passes(RULES)).alias("kept"),
        "n_capitals", "n_stop_words", "n_lines",
    )


def judge_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the site rules, or else the package's filter list, allow or block the URL of every page."""
    rules = read_filter_list(resources.files(__package__).joinpath("url_rules.txt").read_text())
    return judge_urls(read_corpus_table(spark, data_dir, "pages"), SITE_RULES + rules)


def identify_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    found = languages_of(documents(spark, data_dir))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "similarity")


def languages_of(docs: DataFrame) -> DataFrame:
    return identify_languages(docs, learn_languages(docs, ~held_out(F.col("doc_id"))))


def score_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from three quarters of the labels."""
    return quality_of(documents(spark, data_dir), quality_labels(spark, data_dir)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted"
    )


def quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "labels")


def quality_of(docs: DataFrame, labels: DataFrame) -> DataFrame:
    model = learn_quality(docs, labels.where(~held_out(F.col("doc_id"))), "quality")
    return score_quality(docs, model).withColumn("predicted", (F.col("score") >= GOOD_QUALITY).cast("int"))


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the share of it that it holds."""
    return find_contained_items(documents(spark, data_dir), benchmark_items(spark, data_dir))


def benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "benchmark")


def store_document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the word-level ids of every document to a new token store, and tell what reading it back gives.

    The store lies in the session's checkpoint folder.
    """
    docs = documents(spark, data_dir)
    with open(tokenizer_file("word_bpe_49k.json", tokenizer_dir), encoding="utf-8") as f:
        store = write_tokens(docs, state_dir(spark, "tokens"), f.read(), end_id=2)
    return read_tokens(store, docs.select("doc_id").distinct()).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "embeddings")


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the four components with the largest variance, each scaled to variance 1."""
    return whiten(embeddings(spark, data_dir), COMPONENTS)


def scan_document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that every document names, how often and where it grants one by name, and how freely it may be used.

    ``base_labels`` are those of the grants alone; ``labels`` also come from other
    notices and from the expressions behind identifier tags.
    """
    found = scan_licenses(documents(spark, data_dir), NOTICES | LICENSE_GRANTS)
    grants = F.filter("notices", lambda n: n["phrase"].isin(*LICENSE_GRANTS))

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return found.withColumn("grants", grants).select(
        "doc_id",
        "n_words",
        F.aggregate("grants", F.lit(0).cast("long"), lambda total, n: total + n["places"]).alias("n_base"),
        F.array_min("grants.first_word").alias("first_word"),
        F.array_max("grants.last_word").alias("last_word"),
        joined(F.col("grants.label")).alias("base_labels"),
        joined(F.concat("notices.label", F.flatten("expressions.labels"))).alias("labels"),
        F.col("freedom").alias("score"),
    )


def mine_embedding_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of one embedding in 50, for each of its five nearest rows of the same label.

    Rows whose number is a multiple of 7 count under the next label, which mixes
    some near rows of another label in.
    """
    shifted = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = embeddings(spark, data_dir).withColumn("label", shifted)
    return mine_hard_negatives(rows, F.col("vec_id") % ANCHOR_EVERY == 0)
