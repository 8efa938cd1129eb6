"""The corpus jobs: each reads its whole table from a data folder and returns one digest row per record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm import (
    chat, exact_dedup, mixing, packing, passages, phrases, quality, spelling, token_files, toxicity, url_filter, vector_search,
)
from riskframe.llm.tokens import tokenizer_json
from riskframe.llm.work import documents, held_out, written
from riskframe.session import run_folder

#: Score from which a text counts as toxic.
TOXIC_FROM = 0.7
#: Parts of the web that are always crawled or never: the beginning of host and path, and the verdict.
URL_RULES = (
    ("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block"),
)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 2048 tokens."""
    packed = packing.pack_documents(documents(spark, data_dir), tokenizer_json("byte_bpe_50k.json"), end_id=0, capacity=2048)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the one kept of its group of equal texts."""
    return exact_dedup.mark_copies(documents(spark, data_dir))


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as compressed token files and digest what the files give back."""
    path = run_folder(spark, "token-files")
    token_files.write_tokens(documents(spark, data_dir), path, tokenizer_json("word_bpe_49k.json"), end_id=1, vocabulary=49408)
    return token_files.read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def _labels(spark: SparkSession, data_dir: str, label: str) -> DataFrame:
    """doc_id and label of the documents whose labels may be learnt from."""
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")
    return labels.filter(~held_out("doc_id")).select("doc_id", F.col(label).alias("label"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learnt from the labels outside the held-out fold."""
    measured = written(quality.measure(documents(spark, data_dir)), "text-statistics")
    model = quality.fit(measured.join(_labels(spark, data_dir, "quality"), "doc_id"))
    return quality.score(measured, model).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def toxicity_model(spark: SparkSession, data_dir: str, docs: DataFrame) -> list[tuple[int, float]]:
    """The toxicity weights learnt from the labels outside the held-out fold."""
    sample = toxicity.training_sample(_labels(spark, data_dir, "toxic"))
    return toxicity.fit(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels outside the held-out fold."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    return toxicity.score(docs, toxicity_model(spark, data_dir, docs)).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches among all embeddings for every hundredth one."""
    vectors = spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet")
    return vector_search.top_k(vectors, F.col("vec_id") % 100 == 0, k=10, scale=1024)


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Format conversations, write the training sequences and digest what they give back."""
    restored = chat.restore_conversations(written(chat.format_conversations(rows), "chat-sequences"))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join(F.transform("turns", lambda t: t["in_loss"]), "")
    return restored.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
        F.char_length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"), "formatted_chars")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents a temperature mix of all sources holds, how often and in which block."""
    return mixing.mix_sources(documents(spark, data_dir)).select("doc_id", "source", "epoch", "block", "draw")


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passage of at least 50 words that a document repeats from another one, small changes included."""
    return passages.repeated_passages(documents(spark, data_dir))


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Every frequent word of the texts with the more frequent form that it is a variant of."""
    return spelling.spelling_variants(spelling.word_counts(docs, least_letters=6), least_n=5, times=5)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is worth crawling, by rules and by the words in it."""
    pages = spark.read.parquet(f"{data_dir.rstrip('/')}/pages.parquet").select("page_id", "url")
    vocabulary = spelling.word_counts(documents(spark, data_dir), least_letters=2)
    return url_filter.judge_urls(pages, vocabulary, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest phrases of up to five words in every language."""
    return phrases.collocations(documents(spark, data_dir), longest=5, least=100, top=2000)
