"""The operators of this package applied to a folder of tables.

Each function takes a session and the folder and returns one row per document,
page, query or piece as its docstring says."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metrolens.functions.reuse import read_twice
from metrolens.llm import fingerprints as fp
from metrolens.llm import phrases
from metrolens.llm.language import language_of, learn_languages
from metrolens.llm.mixing import lay_out, source_weights
from metrolens.llm.neighbours import in_order
from metrolens.llm.packing import default_vocabulary, place, token_count, token_pieces
from metrolens.llm.quality import grade_documents, learn_quality
from metrolens.llm.repeats import remove_repeats
from metrolens.llm.simhash import near_duplicates
from metrolens.llm.topk import scaled, top_k
from metrolens.llm.toxicity import learn_toxicity, toxicity_score
from metrolens.llm.whitening import stepped, whiten
from metrolens.sources.tables import read_raw


def held_out(doc_id: str = "doc_id"):
    """A third of the documents, by id, from which no classifier learns."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document and an edited copy of it, to measure how fingerprints
    follow edits.

    In the copy the second half of the text gives way to the start of the next
    document, in order of doc_id; the last document is followed by the first. Returns
    doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited and
    near_next, the likeness to the copy and to the next document. Null texts count as
    empty; a table of one document is followed by itself."""
    docs = read_raw(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    place = ["_range", "_place"]
    order = Window.partitionBy("_range").orderBy("_place")
    rows = in_order(docs, "doc_id", ["doc_id", "text"]).withColumns({"n_chars": F.length("text").cast("long"), "following": F.lead("text").over(order)})
    cut = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), (F.col("n_chars") - cut).cast("int")), F.substring("following", F.lit(1), cut))
    versions = rows.select(
        *place, "_guest", "doc_id", "n_chars",
        F.explode(F.array(F.struct(F.lit(0).alias("version"), F.col("text")), F.struct(F.lit(1).alias("version"), edited.alias("text")))).alias("v"),
    ).where("_guest = 0 or v.version = 0")
    versions = versions.select(*place, "_guest", "doc_id", "n_chars", "v.*").withColumn("sha256", F.when(F.col("version") == 1, F.sha2(F.col("text").cast("binary"), 256)))
    marked = fp.fingerprints(versions, [*place, "version", "_guest", "doc_id", "n_chars", "sha256"])
    # A document's copy comes right after it, then the next document.
    after = Window.partitionBy("_range").orderBy("_place", "version")
    marked = marked.withColumns({"edited_sha256": F.lead("sha256").over(after), "edited": F.lead("fingerprint").over(after), "following": F.lead("fingerprint", 2).over(after)})
    return marked.where("version = 0 and _guest = 0").select(
        "doc_id", "n_chars", "edited_sha256",
        fp.as_text(F.col("fingerprint")).alias("fingerprint"), fp.as_text(F.col("edited")).alias("edited_fingerprint"),
        fp.likeness(F.col("fingerprint"), F.col("edited")).alias("near_edited"), fp.likeness(F.col("fingerprint"), F.col("following")).alias("near_next"),
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity, as the labels mark it.

    Labels of held-out documents are not used. Returns doc_id, held_out, score (0 to 1)
    and predicted, which is 1 from a score of 0.7."""
    docs = read_raw(spark, folder, "documents").select("doc_id", "text")
    model = learn_toxicity(docs, read_raw(spark, folder, "labels").where(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity_score(docs["text"], model, spark).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Grade every document: 0 poor, 1 well-formed but toxic, 2 good.

    The ratings come from the labels' two marks; those of held-out documents are not
    used. Returns doc_id, held_out, expected_grade, tail_probability (of grade 1 or more)
    and selected."""
    docs = read_raw(spark, folder, "documents").select("doc_id", "text")
    ratings = read_raw(spark, folder, "labels").where(~held_out()).select("doc_id", F.expr("quality * (2 - toxic)").alias("grade"))
    graded = grade_documents(docs, learn_quality(docs, ratings))
    return graded.select("doc_id", held_out().alias("held_out"), "expected_grade", "tail_probability", "selected")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify the language of every document.

    The languages are learned from the labelled documents that are not held out.
    Returns doc_id, held_out, lang_pred (``und`` without a letter), score, and the
    languages and shares of texts that mix several."""
    docs = read_raw(spark, folder, "documents").select("doc_id", "text", "lang")
    model = learn_languages(docs.where(~held_out()))
    found = docs.select("doc_id", held_out().alias("held_out"), language_of(docs["text"], model, spark).alias("m"))
    return found.select("doc_id", "held_out", F.col("m.lang").alias("lang_pred"), "m.score", "m.langs", "m.shares")


def source_mix(spark: SparkSession, folder: str, ranks_file: str | None = None) -> DataFrame:
    """Lay all documents out as one training stream with evened-out sources.

    Small sources, by the tokens of the vocabulary ``ranks_file`` (as in packed_sequences),
    are repeated, none more than twice. Returns a row for each time that a
    document occurs: doc_id, source, epoch, block and place, the order within a block."""
    docs = read_raw(spark, folder, "documents").select("doc_id", "source", "text")
    counted = read_twice(docs.select("doc_id", "source", token_count(docs["text"], ranks_file or default_vocabulary(), spark).alias("tokens")))
    return lay_out(counted, source_weights(counted, F.col("tokens")), F.col("tokens"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove every byte of a document that a repeated 200-byte passage covers.

    Returns doc_id, n_bytes, n_removed, n_spans and kept_sha256, of the bytes that stay."""
    cut = remove_repeats(read_raw(spark, folder, "documents").select("doc_id", "text"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return cut.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose SimHash fingerprints, of 3-word shingles, link at 2 bits or less.

    Returns doc_id, fingerprint (16 hex digits) and component_id, the group's smallest doc_id."""
    found = near_duplicates(read_raw(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten embeddings with the highest inner product for every hundredth vector.

    Components are taken as whole 1024ths. Returns query_id, rank, vec_id and score."""
    rows = scaled(read_raw(spark, folder, "embeddings"), "vec_id", "embedding", 1024)
    return top_k(rows, rows.where("id % 100 = 0"))


def packed_sequences(spark: SparkSession, folder: str, ranks_file: str | None = None) -> DataFrame:
    """Pack the tokens of all documents into sequences of 1024.

    ``ranks_file`` is a byte pair vocabulary; by default byte_bpe_50k.tiktoken in the folder
    that TOKENIZER_DIR names. Returns doc_id, piece, start, length, ids_crc32, sequence_id and offset."""
    return place(token_pieces(read_raw(spark, folder, "documents"), ranks_file or default_vocabulary(), capacity=1024, end_id=2), capacity=1024)


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Whiten all embeddings along the 32 directions in which they vary most.

    Entries are taken as whole 64ths plus a million. Returns a row for each vector and
    direction: vec_id, component (from 1), n, deviation, whitened, explained and identity_error."""
    rows = whiten(stepped(read_raw(spark, folder, "embeddings"), "vec_id", "embedding", 64, 1_000_000), 32)
    each = rows.select("id", "n", "deviation", "identity_error", F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "c"))
    return each.select(F.col("id").alias("vec_id"), (F.col("at") + 1).alias("component"), "n", "deviation", "c.whitened", "c.explained", "identity_error")


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 best collocations of two to four words in the documents of each language.

    Returns lang, rank, phrase, a (its count), l and r (those of its parts), n (all words) and score."""
    return phrases.collocations(read_raw(spark, folder, "documents"))
