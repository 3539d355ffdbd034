"""Turn raw documents into training tokens: filter, deduplicate, resample by language and tokenize.

    spark-submit --conf spark.checkpoint.dir=hdfs:///checkpoints corpus_pipeline.py TABLES OUTPUT

``TABLES`` is a directory containing ``documents.parquet`` and ``labels.parquet``. Each stage takes the
session, the previous stage's output, and that directory. Every stage except the last returns input rows
unmodified, including extra columns. All stages treat null text as empty and accept an empty table.
"""

from __future__ import annotations

import argparse
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tideweir.llm import byte_bpe
from tideweir.llm.batches import sanitize_text
from tideweir.llm.jaccard import JaccardJoin
from tideweir.llm.mixing import fit_mixture, train_domains
from tideweir.llm.quality import co_train
from tideweir.llm.queries import BYTE_RANKS, load, tokenizer_file
from tideweir.llm.toxicity import train_toxicity
from tideweir.session import build_session, spread, new_work_dir

MAX_COPIES = 2


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents classified as low quality. Keeps all documents if there are no labels."""
    docs = spread(docs)
    return co_train(docs, load(spark, sf_dir, "labels")).keep(docs)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents classified as toxic. Keeps all documents if there are no labels."""
    return train_toxicity(docs, load(spark, sf_dir, "labels")).keep(spread(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated rows, exact duplicates and near-duplicates, keeping the lowest id in each group."""
    return JaccardJoin().drop_duplicates(docs)


def mix_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    weights: Mapping[str, float] | None = None,
    budget: float = 1.0,
) -> DataFrame:
    """Sample ``budget`` times the corpus word count, allocated across languages by ``weights``.

    Weights default to each language's share raised to the power 0.7. Large languages are downsampled and
    small ones upsampled. A language with too little data misses its target, and the shortfall is logged.
    """
    model = train_domains(docs, docs.select("doc_id", "lang"), "lang")
    docs = spread(docs)
    return fit_mixture(docs, model, weights, budget=budget, max_rate=MAX_COPIES).draw(
        docs
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and flag whether its token ids decode back to the original text."""
    tokenizer = byte_bpe.load_tokenizer(tokenizer_file(BYTE_RANKS))
    encoded = byte_bpe.encode(spread(docs), tokenizer, offsets=False, decoded=True)
    is_lossless = encoded["decoded_bytes"] == sanitize_text("text").cast("binary")
    return encoded.select(
        "doc_id",
        "lang",
        "source",
        "n_tokens",
        "token_ids",
        is_lossless.alias("round_trip_ok"),
    )


PIPELINE_STAGES = [
    ("quality", keep_good),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_languages),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the pipeline on the ``documents`` table and return the final stage's result.

    Each stage's result is written as Parquet to ``output/<stage name>`` and read back as the next stage's
    input. ``output`` defaults to a new subdirectory of the shared work directory.
    """
    output = output or new_work_dir(spark, "corpus")
    docs = load(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{output}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{output}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter
    )
    parser.add_argument("tables")
    parser.add_argument("output")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.tables, arguments.output)
