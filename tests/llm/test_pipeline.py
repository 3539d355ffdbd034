"""Test that each pipeline stage removes the documents it targets, using synthetic texts."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.samples import EDGE_CASE_TEXTS, TextGenerator, documents
from tests.support.tables import column, rows_of

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
    | dict.fromkeys(["score", "id", "component_id", "rate", "n_tokens"], pa.string())
)
LABELS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
)

pytestmark = pytest.mark.usefixtures("tokenizer_folder")


def run(spark, folder, docs, labels):
    """Run the pipeline and return the output DataFrame of each stage."""
    pq.write_table(
        pa.Table.from_pylist(docs, DOCUMENTS_SCHEMA), folder / "documents.parquet"
    )
    pq.write_table(
        pa.Table.from_pylist(labels, LABELS_SCHEMA), folder / "labels.parquet"
    )
    corpus_pipeline.run(spark, str(folder), f"{folder}/stages")
    return [
        spark.read.parquet(f"{folder}/stages/{name}")
        for name, _ in corpus_pipeline.PIPELINE_STAGES
    ]


def test_filter_stages_remove_only_low_quality_toxic_and_duplicate_documents(
    spark, tmp_path
):
    common_gen = TextGenerator(1)
    rare_gen = TextGenerator(2, "xo zu qi vy da fe")
    clean = [common_gen.text() for _ in range(500)] + [
        rare_gen.text() for _ in range(100)
    ]
    duplicates = clean[:20] + [
        f"{text} Ba." for text in clean[20:40] if len(text.split()) > 20
    ]
    texts = [
        *clean,
        *[common_gen.junk() for _ in range(100)],
        *[common_gen.abuse() for _ in range(100)],
        *duplicates,
    ]
    docs = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": "xx" if 500 <= doc_id < 600 else "ba",
            "source": "web",
            "rate": "mine",
        }
        for doc_id, text in enumerate(texts)
    ]
    edge_cases = [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in enumerate(EDGE_CASE_TEXTS, 1_000)
    ]
    labels = [
        {"doc_id": n, "quality": int(not 600 <= n < 700), "toxic": int(n >= 700)}
        for n in range(0, 800, 2)
    ]
    *filtered, encoded = run(
        spark,
        tmp_path,
        [*docs, docs[1], {"text": common_gen.text()}, *edge_cases],
        labels,
    )

    assert all(stage.columns == DOCUMENTS_SCHEMA.names for stage in filtered)
    high_quality, non_toxic, deduplicated, mixed = (
        sorted(column(stage.where("doc_id < 1000"), "doc_id")) for stage in filtered
    )
    assert set(high_quality) == set(range(len(texts))) - set(range(600, 700))
    assert set(non_toxic) == set(high_quality) - set(range(700, 800))
    assert deduplicated == list(range(600))
    assert max(map(mixed.count, mixed)) <= corpus_pipeline.MAX_COPIES
    assert (
        0
        < sum(doc_id < 500 for doc_id in mixed) / 500
        < sum(doc_id >= 500 for doc_id in mixed) / 100
    )
    assert set(column(filtered[-1].where("doc_id < 1000"), "rate")) == {"mine"}
    assert (
        column(encoded.select("round_trip_ok"), "round_trip_ok")
        == [True] * filtered[-1].count()
    )


def test_mixing_preserves_size_of_monolingual_corpus(spark):
    generator = TextGenerator(1)
    docs = documents(spark, [generator.text() for _ in range(200)], lang=["ba"] * 200)
    assert corpus_pipeline.mix_languages(spark, docs, "").count() == 200


def count_words_after_mixing(spark, n_common, n_rare, **options):
    """Mix a two-language corpus with the given document counts and return the word count per language."""
    generators = {"ba": TextGenerator(1), "xx": TextGenerator(2, "xo zu qi vy da fe")}
    langs = ["ba"] * n_common + ["xx"] * n_rare
    docs = documents(
        spark, [" ".join(generators[lang].words(40)) for lang in langs], lang=langs
    )
    mixed = corpus_pipeline.mix_languages(spark, docs, "", **options)
    return {lang: 40 * count for lang, count in mixed.groupBy("lang").count().collect()}


def test_mixing_respects_budget_and_weights(spark):
    word_counts = count_words_after_mixing(
        spark, 3_000, 1_000, weights={"ba": 3, "xx": 2}, budget=0.5
    )
    assert word_counts == pytest.approx({"ba": 40 * 1_200, "xx": 40 * 800}, rel=0.05)


@pytest.mark.parametrize("rare", [1, 15, 20, 60, 200])
def test_mixing_retains_low_resource_language_without_shrinking_corpus(
    spark, rare, caplog
):
    word_counts = count_words_after_mixing(spark, 6_000, rare)
    assert word_counts["xx"] >= 40 * rare
    assert sum(word_counts.values()) == pytest.approx(40 * (6_000 + rare), rel=0.01)
    assert "xx falls" in caplog.text


def test_empty_corpus_produces_empty_stage_outputs(spark, tmp_path):
    assert [rows_of(stage) for stage in run(spark, tmp_path, [], [])] == [[]] * 5
