"""Operators of this package applied to a folder of tables, ``job(spark, folder)`` each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.llm import bpe, cover_tree, credentials, language, line_dedup, mixing, phrases, quality, sanitise, simhash, substring
from stationlake.llm.storage import stored
from stationlake.sources.tables import table_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without passages of 20 or more words that an earlier place has too."""
    cut = substring.remove_repeated_passages(_table(spark, folder, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cut.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))


def held_out(id: str = "doc_id"):
    """Whether a document is kept from training: by the CRC-32 of its id as text."""
    return F.crc32(F.col(id).cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, from a network trained on three quarters of the labels."""
    docs = _table(spark, folder, "documents")
    model = language.fit(docs.where(~held_out()))
    return language.identify(docs.select("doc_id", held_out().alias("held_out"), "text"), model).drop("text")


def token_digests(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Token counts and digests of every document's ids and of what they decode to.

    ``tokenizer`` is a ``.tiktoken`` file; by default the 50k byte-level vocabulary in the
    folder that the environment variable TOKENIZER_DIR names.
    """
    vocabulary = bpe.read_vocabulary(spark, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoded = bpe.encode_texts(_table(spark, folder, "documents"), vocabulary)
    return encoded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def simhash_classes(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate class of every document."""
    prints = stored(simhash.fingerprints(_table(spark, folder, "documents")), "simhash")
    return simhash.near_duplicates(prints).withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of the sources at weights 5, 2, 1 takes, and
    for which output shards."""
    plan = mixing.plan_mix(_table(spark, folder, "documents"))
    return plan.select("doc_id", "source", "size", "source_size", "target", "taken", "draws")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures and the verdict of risk-controlled quality rules for every document."""
    return quality.judge(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def line_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Per document its lines with a visible character and the numbers of those that stay
    when lines within two edits of an earlier one go. Documents without an id keep all."""
    docs = _table(spark, folder, "documents")
    visible = F.filter(F.split("text", "\n"), lambda x: F.translate(x, quality.SPACES, "") != "")
    kept = line_dedup.kept_lines(docs).withColumnRenamed("doc_id", "of")
    places = F.filter(F.transform(F.split("text", "\n"), lambda x, n: F.when(F.translate(x, quality.SPACES, "") != "", n)), F.isnotnull)
    lines = docs.select("doc_id", F.coalesce(F.size(visible), F.lit(0)).cast("long").alias("n_lines"), F.when(F.col("doc_id").isNull(), places).alias("all"))
    lines = lines.join(kept, F.col("doc_id") == F.col("of"), "left")
    kept = F.coalesce("kept", "all", F.array().cast("array<int>"))
    return lines.select("doc_id", "n_lines", (F.col("n_lines") - F.size(kept)).alias("n_removed"), kept.alias("kept_lines"))


def _with_digests(found: DataFrame, kinds) -> DataFrame:
    """Spans counted by kind, joined as kind:start:end, and the digest of the basic ones."""
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    joined = lambda c: F.array_join(F.transform(c, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", *map(count, kinds), F.sha2(joined("base"), 256).alias("base_sha256"), joined("spans").alias("spans"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document, with the terms that reveal it."""
    return _with_digests(sanitise.sanitise(_table(spark, folder, "documents")), sanitise.PATTERNS)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, with the parts that complete them to credentials."""
    return _with_digests(credentials.find_credentials(_table(spark, folder, "documents")), credentials.STRONG)


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 most closely tied phrases of two and three words in each language."""
    docs = _table(spark, folder, "documents")
    return phrases.collocations(docs.select("text", F.coalesce("lang", F.lit(language.UNDETERMINED)).alias("lang")))


def vector_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate class of every vector, within its label."""
    found = cover_tree.near_vectors(_table(spark, folder, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
