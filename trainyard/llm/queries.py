"""The text jobs over whole tables, with their production settings.

Each function takes the session and the folder that holds the Parquet tables, applies one
operator to its table and returns one row per document, page or match.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trainyard.llm import (
    curve_shards, decontamination, languages, line_duplicates, near_duplicates, personal_data, sentencepieces,
    token_grammar, tokenizer_files, toxicity, url_filter, vector_search,
)
from trainyard.session import new_work_dir

N_SHARDS = 40


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Group documents whose 5-word shingles are at least 75 % alike."""
    return near_duplicates.near_duplicate_groups(_table(spark, root, "documents"))


def curve_ordered_shards(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as 40 shards of equal row count, along a curve through their metadata.

    The rows describe the documents as read back from the shard files.
    """
    docs = _table(spark, root, "documents").withColumn("size", _stored_size())
    sharded = curve_shards.shard_along_curve(docs, N_SHARDS, ["source", "lang", "size", "doc_id"], tie="doc_id")
    return shards_digest(curve_shards.write_shards(sharded.drop("size"), new_work_dir(spark, "shards")))


def _stored_size() -> Column:
    return (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long")


def shards_digest(sharded: DataFrame) -> DataFrame:
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    return sharded.select("doc_id", _stored_size().alias("size"), checksum.alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
                          F.lit(None).cast("int").alias("grown_shard"), "curve")


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Measure how much of each document is made of benchmark passages."""
    found = decontamination.benchmark_hits(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items", F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Find the 20 best matches of every vector whose id is divisible by 20."""
    return vector_search.top_matches(_table(spark, root, "embeddings"), "vec_id % 20 = 0", k=20)


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Drop lines that repeat an earlier line, up to two edits, from every document."""
    kept = line_duplicates.drop_repeated_lines(_table(spark, root, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "text", F.coalesce(F.size("gone"), F.lit(0)).alias("n_dropped"))


def _fold(parts: int):
    """A stable split of the documents by their id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(parts))


#: Sites whose pages are known to be wanted or not; everything else is judged by its URL.
URL_RULES = [
    url_filter.Rule("block", "net", "/"),
    url_filter.Rule("allow", "example.net", "/en/"),
    url_filter.Rule("block", "example.com", "/de/"),
    url_filter.Rule("allow", "org", "/fr/"),
]


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return url_filter.judge_urls(_table(spark, root, "pages"), URL_RULES)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict every document's language; a quarter of the documents is held out from learning."""
    docs = _table(spark, root, "documents")
    found = languages.identify_languages(docs, learn_from=_fold(4) != 2)
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Score every document for toxicity; a fifth of the documents is held out from learning."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    labels = _table(spark, root, "labels").where(_fold(5) != 0).select("doc_id", "toxic")
    scored = toxicity.score_toxicity(docs, toxicity.labelled_texts(docs, labels))
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Find emails, addresses, card and phone numbers in every document."""
    return personal_data.personal_data_digest(personal_data.find_personal_data(_table(spark, root, "documents")))


def sentencepiece_tokens(spark: SparkSession, root: str, model: str = "piece_bpe_32k.model") -> DataFrame:
    """Encode every document, decode the ids again and say whether the text came back."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], model)
    coded = sentencepieces.encode_and_decode(_table(spark, root, "documents").select("doc_id", "text"), path)
    return coded.select("doc_id", F.size("ids").alias("n_tokens"), "ids",
                        (F.col("decoded") == F.coalesce(F.translate("text", sentencepieces.MARK, " "), F.lit(""))).alias("round_trip"))


def token_blocks(spark: SparkSession, root: str, tokenizer: str = "word_bpe_49k.json") -> DataFrame:
    """Write all documents' token ids as compressed blocks and read them back."""
    encoder = tokenizer_files.text_encoder(spark, os.path.join(os.environ["TOKENIZER_DIR"], tokenizer))
    path = new_work_dir(spark, "token-blocks")
    token_grammar.write_tokens(_table(spark, root, "documents"), path, encoder, end_id=1)
    return token_grammar.token_digests(spark.read.parquet(path))
