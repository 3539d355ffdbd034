"""Predefined corpus queries. Each takes a Spark session and a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic),
``embeddings`` (vec_id, embedding) and ``pages`` (page_id, url, html).
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, sha2, try_element_at

from tideweir.llm import bit_sliced, byte_bpe
from tideweir.llm.divergence import SourceAudit
from tideweir.llm.fill_in_middle import FillInMiddle
from tideweir.llm.html_text import extract_main_text
from tideweir.llm.jaccard import JaccardJoin
from tideweir.llm.language_model import train_language_model
from tideweir.llm.mixing import fit_mixture, train_domains, with_group_totals
from tideweir.llm.quality import co_training
from tideweir.llm.token_counts import PieceCounter, count_tokens
from tideweir.llm.toxicity import train_toxicity
from tideweir.plans.catalog import get_table_path
from tideweir.session import spread

BYTE_RANKS = "byte_bpe_50k.tiktoken"
PIECE_MODEL = "piece_bpe_32k.model"
LANGUAGE_WEIGHTS = {"en": 0.4, "de": 0.2, "es": 0.2, "fr": 0.2}


def load(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(get_table_path(tables, name))


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's probability of being high quality, based on its content, its page metadata and both."""
    with co_training(
        spread(load(spark, tables, "documents")), load(spark, tables, "labels")
    ) as corpus:
        scored_df = corpus.scores()
    meets_threshold = col("quality_score") >= 0.5
    return scored_df.select(
        "doc_id",
        "quality_score",
        meets_threshold.alias("keep"),
        "content_score",
        "page_score",
    )


def top_inner_products(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top five other vectors by quantised inner product for each ``vec_id`` divisible by 50."""
    vectors = load(spark, tables, "embeddings")
    index = bit_sliced.build_index(bit_sliced.quantise(vectors))
    return bit_sliced.search(
        index, bit_sliced.quantise(vectors.where(col("vec_id") % 50 == 0)), k=5
    )


def token_round_trip(
    spark: SparkSession, tables: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's byte-level token count, with checksums of the token ids and the decoded bytes."""
    tokenizer = byte_bpe.load_tokenizer(tokenizer_file(BYTE_RANKS, tokenizers))
    encoded_df = byte_bpe.encode(
        spread(load(spark, tables, "documents")), tokenizer, packed=True, decoded=True
    )
    chars_covered = coalesce(try_element_at("token_ends", lit(-1)), lit(0)).cast("long")
    return encoded_df.select(
        "doc_id",
        "n_tokens",
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded_bytes", 256).alias("decoded_sha256"),
        chars_covered.alias("chars_covered"),
    )


def near_duplicate_components(spark: SparkSession, tables: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using five-word shingles and a Jaccard threshold of 0.8."""
    return JaccardJoin().components(load(spark, tables, "documents"))


def document_token_counts(
    spark: SparkSession, tables: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 4,096-token context window."""
    counter = PieceCounter(tokenizer_file(PIECE_MODEL, tokenizers))
    counts_df = count_tokens(spread(load(spark, tables, "documents")), counter)
    return counts_df.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def mixing_rates(spark: SparkSession, tables: str) -> DataFrame:
    """Return per-document sampling rates that match `LANGUAGE_WEIGHTS` while preserving the corpus size."""
    docs = load(spark, tables, "documents")
    mixture = fit_mixture(
        spread(docs),
        train_domains(docs, docs.select("doc_id", "lang"), "lang"),
        LANGUAGE_WEIGHTS,
    )
    rates_df = mixture.rate(spread(docs)).select(
        "doc_id", "source", "domain", "posterior", "n_words", "rate", "copies"
    )
    return with_group_totals(rates_df, "source")


def page_main_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    return extract_main_text(spread(load(spark, tables, "pages"))).select(
        "page_id", "url", "text", "n_chars"
    )


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's probability of being toxic. A quarter of the labels are held out for evaluation."""
    docs = load(spark, tables, "documents")
    is_held_out = _is_in_fold(2, folds=4)
    model = train_toxicity(docs, load(spark, tables, "labels").where(~is_held_out))
    return model.score(spread(docs)).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def fill_in_middle_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's fill-in-the-middle split, with checksums of the transformed and restored text."""
    transform = FillInMiddle()
    return transform.restore(
        transform.apply(spread(load(spark, tables, "documents")))
    ).select(
        "doc_id",
        col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        sha2("output", 256).alias("output_sha256"),
        sha2("restored", 256).alias("restored_sha256"),
    )


def language_model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score each document's likelihood under an n-gram model of the corpus. A fifth are held out from training."""
    docs = spread(load(spark, tables, "documents")).withColumn(
        "held_out", _is_in_fold(1, folds=5)
    )
    model = train_language_model(docs.where(~col("held_out")))
    train_tokens = lit(model.facts.train_tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def source_divergences(spark: SparkSession, tables: str) -> DataFrame:
    """Report, per language, pairwise term distribution divergences between sources and their overrepresented terms."""
    return SourceAudit().report(spread(load(spark, tables, "documents")))


def _is_in_fold(fold: int, folds: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold``. Rows with a null id belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)
