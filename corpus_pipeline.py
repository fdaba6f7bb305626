"""From raw documents to packed training sequences.

STAGES lists the steps in order. Each takes (spark, docs, folder), where ``docs`` has the
columns of the documents table, and returns a DataFrame; all but the last return the same
columns. ``run`` applies them one after another and stores each step's result.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolens.functions.reuse import read_twice
from metrolens.llm.language import keep_identified, learn_languages
from metrolens.llm.mixing import lay_out, source_weights
from metrolens.llm.packing import default_vocabulary, place, token_count, token_pieces
from metrolens.llm.repeats import remove_repeats
from metrolens.llm.simhash import keep_first
from metrolens.session import shared_folder
from metrolens.sources.tables import read_raw


def identify_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents mainly in one of the languages that the table's labels name."""
    return keep_identified(docs, learn_languages(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return keep_first(docs, shingle=3, distance=2)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 200 bytes or more that occur elsewhere; documents with nothing else go."""
    cut = remove_repeats(docs, length=200, as_text=True).where("size(removed) = 0 or kept <> ''")
    cut = cut.withColumn("text", F.when(F.size("removed") > 0, F.col("kept")).otherwise(F.col("text")))
    return cut.withColumn("n_chars", F.coalesce(F.length("text"), F.lit(0)).cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Even the sources out by repeating small ones, none more than twice.

    Sizes are in tokens of the vocabulary that packing uses. The stream is laid out without
    the texts, for which their hashes stand; each row then comes as often as it is in the stream."""
    own = ["doc_id", F.xxhash64("text").alias("text")]
    slim = read_twice(docs.select(*own, "source", token_count(docs["text"], default_vocabulary(), spark).alias("tokens")))
    stream = lay_out(slim, source_weights(slim, F.col("tokens"), repetitions=2.0), F.col("tokens"))
    key = F.xxhash64("doc_id", "text").alias("_key")
    # Equal rows come equally often.
    times = stream.groupBy(key).agg(F.ceil(F.count("*") / F.count_if(F.col("epoch") == 1)).cast("int").alias("_times"))
    return docs.withColumn("_key", F.xxhash64(*own)).join(times, "_key").withColumn("_time", F.explode(F.sequence(F.lit(1), "_times"))).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the tokens into sequences of 1024, with the vocabulary in the folder TOKENIZER_DIR.

    Each piece carries its token ids, so the result is all that training reads. Pieces are dealt
    to sequences at random, and these are in a random order, so every stretch of them has about
    the mix of the whole."""
    pieces = token_pieces(docs, default_vocabulary(), capacity=1024, end_id=2, with_ids=True, deflated=True)
    return place(pieces, capacity=1024, seed=0)


STAGES = [
    ("language_id", identify_languages),
    ("near_dedup", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table in ``folder``.

    Every result is written to a new folder beside the checkpoints and read again, so a
    lost executor costs no earlier stage."""
    docs = read_raw(spark, folder, "documents")
    out = f"{shared_folder(spark)}/metrolens/pipeline-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
