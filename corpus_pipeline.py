"""From raw documents to training tokens: the stages in order, each on what the one
before it kept.

Every stage takes (spark, docs, folder) and returns a DataFrame; all but the last return
the columns of ``docs``. A caller writes each result as Parquet and reads it back as the
next stage's ``docs``; ``run`` does so in the folder the cluster shares.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.llm import bpe, language, line_dedup, mixing, simhash
from stationlake.llm.queries import held_out
from stationlake.llm.storage import stored
from stationlake.operators.joins import bounded_broadcast
from stationlake.sources.tables import table_path

MIN_SCORE = 0.5
# Up to so many document numbers are sent to every task; more are joined by a shuffle.
BROADCAST_ROWS = 1_000_000


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents in a language the network knows, and set ``lang`` to it. Texts without
    letters and those of which it is less than half sure, on average, go."""
    model = language.fit(docs.where(~held_out()))
    found = language.identify(docs, model, lang_pred="__lang", score="__score")
    found = found.where((F.col("__lang") != language.UNDETERMINED) & (F.col("__score") >= MIN_SCORE))
    return found.withColumn("lang", F.col("__lang")).select(*docs.columns)


def _measured(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def remove_duplicate_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut lines that an earlier document or line has up to two edits; documents of which
    nothing is left go."""
    return _measured(line_dedup.drop_lines(docs, line_dedup.kept_lines(docs)))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each SimHash class keep the document with the smallest id, once if its row is
    repeated. Documents without an id stay."""
    prints = stored(simhash.fingerprints(docs, shingle=4), "simhash")
    classes = stored(simhash.near_duplicates(prints, max_bits=4).groupBy("doc_id", "component_id").count(), "classes")
    # only documents that go or are repeated meet the texts; the rest stay where they are
    touched = classes.where("doc_id != component_id or count > 1")
    touched = touched.select(F.col("doc_id").alias("__of"), (F.col("doc_id") == F.col("component_id")).alias("__first"))
    marked = docs.join(bounded_broadcast(touched, BROADCAST_ROWS), F.col("doc_id") == F.col("__of"), "left")
    once = marked.where("__first").dropDuplicates(["doc_id"])
    return marked.where("__first is null").unionByName(once).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat, keep or leave documents so that the sources meet their target weights. A
    document drawn twice is two rows."""
    return _measured(mixing.draw_mix(docs, mixing.plan_mix(docs)))


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids (binary, little-endian unsigned 32-bit) and their number for each row."""
    vocabulary = bpe.read_vocabulary(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return bpe.encode_texts(docs, vocabulary).select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("language ID", identify_language),
    ("line dedup", remove_duplicate_lines),
    ("SimHash near-dedup", remove_near_duplicates),
    ("mixing sources to target weights", mix_sources),
    ("byte-level BPE encoding and decoding", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents`` in ``folder``."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
