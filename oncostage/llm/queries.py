"""Named jobs over the corpus tables: ``documents``, ``labels``, ``benchmark``, ``pages`` and
``embeddings`` in ``data_dir``.  Vocabulary files come from the folder ``tokenizers``, which
defaults to the environment variable TOKENIZER_DIR."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oncostage.llm import byte_bpe, collocations, decontamination, jaccard_join, line_dedup, nearest, phrase_dedup
from oncostage.llm import quality, secrets, token_counts, toxicity, url_filter
from oncostage.llm.texts import read_table


def _vocabulary(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 2048 tokens."""
    documents = read_table(spark, data_dir, "documents")
    return token_counts.count_tokens(documents, _vocabulary("word_bpe_49k.json", tokenizers))


def document_byte_bpe(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of the byte-level BPE ids of every document and of the text they decode to."""
    documents = read_table(spark, data_dir, "documents")
    coded = byte_bpe.encode_and_decode(documents, _vocabulary("byte_bpe_50k.tiktoken", tokenizers))
    ids = F.concat_ws(" ", F.col("token_ids").cast("array<string>"))
    return coded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(ids.cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )


def is_held_out(doc_id: str) -> Column:
    """A third of the ids, by checksum, that classifiers never learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document by a model that has not seen the held-out third."""
    documents, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    model = quality.train(documents, labels.where(~is_held_out("doc_id")))
    scored = quality.score(documents.select("doc_id", "text"), model)
    return scored.select(
        "doc_id",
        is_held_out("doc_id").alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.5).cast("int").alias("predicted"),
    )


#: What the crawl rules of the corpus allow and block, by host and beginning of the path.
URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each web page's address is allowed, by rule or by the templates of its host."""
    return url_filter.judge_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document, without the runs of lines that an earlier document has."""
    return line_dedup.remove_repeated_lines(read_table(spark, data_dir, "documents"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth vector."""
    return nearest.nearest_vectors(read_table(spark, data_dir, "embeddings"), "vec_id % 100 = 0")


def documents_without_repeated_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document stand in 13-word sequences of earlier documents, and a
    digest of the words that remain."""
    kept = phrase_dedup.remove_repeated_phrases(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def document_similarity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-identical texts that every document belongs to."""
    return jaccard_join.link_documents(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that stand in training documents."""
    return decontamination.find_leaks(*(read_table(spark, data_dir, name) for name in ("documents", "benchmark")))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where credentials stand in documents."""
    return secrets.scan_secrets(read_table(spark, data_dir, "documents"))


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fixed phrases of each language: word sequences whose parts seldom stand alone."""
    return collocations.mine_collocations(read_table(spark, data_dir, "documents"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document by a model that has not seen the held-out fifth of the
    labels."""
    documents, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    scorer = toxicity.train(documents, labels.where(~held_out))
    return toxicity.score(documents.select("doc_id", "text"), scorer).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted")
    )
