"""Each operator over its whole table, with the digests that compare results without moving texts.

Every function takes the session and the folder that holds the tables.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm.near_dedup import near_duplicates
from tickerlake.llm.quality_model import learn_quality, score_quality
from tickerlake.llm.quality_rules import fails, rule_ledger
from tickerlake.llm.ranked_search import rank_documents
from tickerlake.llm.secret_scan import find_secrets
from tickerlake.llm.sentence_pieces import decode_ids, encode_texts
from tickerlake.llm.sequence_packing import pack_pieces, token_pieces
from tickerlake.llm.source_mixing import mix_sources
from tickerlake.llm.storage import new_folder
from tickerlake.llm.substring_dedup import remove_repeats
from tickerlake.llm.top_k_search import exact_top_k
from tickerlake.llm.toxicity import learn_toxicity, score_toxicity
from tickerlake.llm.web_archive import read_archive, write_archive
from tickerlake.sources.tables import read_table

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"


def fold(count: int) -> Column:
    """Fold of a document, from 0 to ``count`` - 1, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % count


def documents(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "documents", "doc_id", "text")


def judge_quality_rules(spark: SparkSession, base: str) -> DataFrame:
    """Measurements of each document, and whether the base rules and policy v2 keep it."""
    return rule_ledger(documents(spark, base)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        fails("base").alias("base_failed"), (~(fails("base") | fails("v2"))).alias("kept"), "failures")


def encode_and_decode(spark: SparkSession, base: str, model_path: str | None = None) -> DataFrame:
    """Number and digest of each document's piece ids, and digest of the text decoded from them."""
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    decoded = decode_ids(encode_texts(documents(spark, base), model_path), model_path)
    return decoded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))


def archive_pages(spark: SparkSession, base: str) -> DataFrame:
    """Write all pages as WARC archives and list the captures read back from them."""
    folder = new_folder(spark, "archive")
    directory = write_archive(read_table(spark, base, "pages", "page_id", "url", "html"), folder)
    return read_archive(directory, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The 5 best matches of every fiftieth vector by inner product of components in steps of 1/256."""
    whole = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")))
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    vectors = read_table(spark, base, "embeddings", "vec_id", "embedding").where(usable).select(F.col("vec_id").alias("id"), whole.alias("vector"))
    return exact_top_k(vectors.where("id % 50 = 0"), vectors, 5).withColumnRenamed("id", "vec_id")


def mix_documents(spark: SparkSession, base: str) -> DataFrame:
    """Words that a mix of all sources takes of each document."""
    return mix_sources(read_table(spark, base, "documents", "doc_id", "text", "source")).select(
        "doc_id", "size", "source_size", "target", "taken", "source")


def locate_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Secrets of each document: counts by pattern, a digest of pattern matches, and all spans."""
    found = find_secrets(documents(spark, base))
    named = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(named(F.filter("spans", lambda s: s["kind"] != "likely")), 256).alias("base_sha256"),
                        named(F.col("spans")).alias("spans"))


def rate_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of each document by a model that hasn't seen the labels of fold 0 of 5."""
    texts, labels = documents(spark, base), read_table(spark, base, "labels", "doc_id", "toxic")
    scored = score_toxicity(texts, learn_toxicity(texts, labels, fold(5) != 0))
    return scored.select("doc_id", (fold(5) == 0).alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def rate_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality of each document by a model that hasn't seen the labels of fold 1 of 3."""
    texts, labels = documents(spark, base), read_table(spark, base, "labels", "doc_id", "quality")
    scored = score_quality(texts, learn_quality(texts, labels, fold(3) != 1))
    return scored.select("doc_id", (fold(3) == 1).alias("held_out"), F.col("quality_score").alias("score"), (F.col("quality_score") >= 0.5).cast("int").alias("predicted"))


def group_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles overlap by 85 percent or more."""
    return near_duplicates(documents(spark, base), shingle_words=3, threshold=85)


def cut_repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """Words of each document that passages found earlier in the corpus take away, and a digest of the rest."""
    return remove_repeats(documents(spark, base)).select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def pack_documents(spark: SparkSession, base: str, tokenizer_path: str | None = None) -> DataFrame:
    """Place of each token piece of all documents in training sequences of 4096 tokens, with a checksum of its ids."""
    pieces = token_pieces(documents(spark, base), tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER))
    return pack_pieces(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def rank_for_benchmark(spark: SparkSession, base: str) -> DataFrame:
    """The 20 documents that score best for each benchmark text."""
    return rank_documents(documents(spark, base), read_table(spark, base, "benchmark", "item_id", "text"))
