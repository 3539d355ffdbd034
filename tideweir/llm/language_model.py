"""Score texts with an n-gram language model whose counts are stored in a log-frequency Bloom filter.

All n-grams in the training texts are counted, without pruning. Tasks pre-aggregate 64-bit keys before a single
shuffle that partitions by key range, so frequent words do not cause skew. Each range becomes a *shard*
of the filter, and the number of shards grows with the corpus. Each shard also stores exact unigram
counts, which provide a baseline to compare the model against.

A filter within the size limit is broadcast, which makes scoring map-only. A larger one stays distributed, and
blocks of texts shuffle their lookup keys to its shards instead. Both strategies produce the same scores.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import asdict, dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    sha2,
    xxhash64,
)

from tideweir.folders import Location
from tideweir.llm.batches import (
    to_binary_array,
    release_memory,
    slices,
    is_run_start,
    unpack,
    sanitize_text,
    with_arrow_columns,
)
from tideweir.llm.log_frequency import LogFrequencyFilter, dequantise
from tideweir.llm.ngrams import Ngrams, is_token, unigram_probabilities
from tideweir.session import new_work_dir

MAX_BROADCAST_BYTES = 192 << 20

_SHARDS = "shard long, bits binary, tokens binary, token_counts binary"
_SCORES = "n_tokens long, n_known long, base_score double, score double"
_SCORE_NAMES = [field.split()[0] for field in _SCORES.split(",")]
_EVENTS_AT_ONCE = 4_000_000
# Bytes of training text per shard: the minimum until there are `_ENOUGH_SHARDS`, then growing up to the maximum.
_LEAST_SHARD_TEXT = 1 << 20
_MOST_SHARD_TEXT = 32 << 20
_ENOUGH_SHARDS = 256
_BLOCK_TEXT = 8 << 20


@dataclass(frozen=True)
class ModelMetadata:
    """Model parameters and training statistics that scoring needs in addition to the shards."""

    order: int
    base: float
    shards: int
    text_bytes: int
    model_bytes: int
    train_tokens: int
    vocabulary: int


class _Shards(NamedTuple):
    """Some or all shards of a model, concatenated in memory for vectorised lookups."""

    base: float
    bits: bytearray
    starts: np.ndarray
    sizes: np.ndarray
    tokens: bytes
    token_counts: bytes

    @classmethod
    def of(cls, rows: Iterable[Mapping], metadata: ModelMetadata) -> _Shards:
        # The first 64-bit word stays zero and serves as the empty filter for shards that have no row.
        bits = bytearray(8)
        starts = np.zeros(metadata.shards, np.int64)
        sizes = np.ones(metadata.shards, np.int64)
        unigrams = {}
        for row in rows:
            starts[row["shard"]], sizes[row["shard"]] = (
                len(bits) // 8,
                len(row["bits"]) // 8,
            )
            bits += row["bits"]
            unigrams[row["shard"]] = row["tokens"], row["token_counts"]
        unigram_buffers = [
            b"".join(unigrams[shard_id][i] for shard_id in sorted(unigrams))
            for i in (0, 1)
        ]
        return cls(metadata.base, bits, starts, sizes, *unigram_buffers)

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the filter level of each key and the exact count of each unigram key."""
        bloom_filter = LogFrequencyFilter(
            np.frombuffer(self.bits, np.uint64), self.base
        )
        shard_ids = _shard_of(keys, len(self.starts))
        levels = bloom_filter.levels(
            keys, self.starts[shard_ids], self.sizes[shard_ids]
        )
        vocab_keys = np.frombuffer(self.tokens, np.uint64)
        query_keys = keys[is_token(keys)]
        if not len(vocab_keys):
            return levels, np.zeros(len(query_keys), np.int64)
        indices = np.searchsorted(vocab_keys[:-1], query_keys)
        return levels, np.frombuffer(self.token_counts, np.int64)[indices] * (
            vocab_keys[indices] == query_keys
        )


LookupFn = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


def train_language_model(
    docs: DataFrame,
    path: str | None = None,
    *,
    text: str = "text",
    order: int = 2,
    base: float = 2.0,
    bits_per_entry: int = 10,
) -> LanguageModel:
    """Count n-grams of up to ``order`` tokens in the full texts and save the model to the new directory ``path``.

    Counts are quantised to within a factor of ``base``. The false positive rate per probe is about 1 in 50
    with 10 ``bits_per_entry`` and 1 in 230 with 16. A null text is treated as empty, i.e. as one end token.
    Duplicate rows are each counted. An empty input produces an empty model that scores every text as 0.
    """
    if order < 1 or base <= 1 or bits_per_entry < 4:
        raise ValueError(
            "the order must be 1 or more, the base above 1, and bits_per_entry 4 or more"
        )
    spark = docs.sparkSession
    texts = docs.select(sanitize_text(text).alias("text"))
    path = path or new_work_dir(spark, "language-model")
    text_bytes = _text_bytes(docs, text)
    shard_text_bytes = min(
        max(text_bytes // _ENOUGH_SHARDS, _LEAST_SHARD_TEXT), _MOST_SHARD_TEXT
    )
    num_shards = text_bytes // shard_text_bytes + 1

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key_buffer = []
        for chunk in (
            batch["text"][row_slice]
            for batch in batches
            for row_slice in slices(batch["text"])
        ):
            key_buffer.append(Ngrams.of(chunk, order).events())
            if sum(map(len, key_buffer)) >= _EVENTS_AT_ONCE:
                yield _flush_counts(key_buffer, num_shards)
        if key_buffer:
            yield _flush_counts(key_buffer, num_shards)
        release_memory()

    def build_shard(partial_counts: pa.Table) -> pa.Table:
        keys, inverse = np.unique(
            unpack(partial_counts["keys"], np.uint64), return_inverse=True
        )
        counts = np.bincount(
            inverse, unpack(partial_counts["counts"], np.uint32)
        ).astype(np.int64)
        bits = LogFrequencyFilter.of(keys, counts, base, bits_per_entry).words
        is_unigram = is_token(keys)
        arrays = {
            "bits": bits,
            "tokens": keys[is_unigram],
            "token_counts": counts[is_unigram],
        }
        row = {name: values.tobytes() for name, values in arrays.items()}
        row |= {
            "size": sum(map(len, row.values())),
            "n_tokens": counts[is_unigram].sum(),
            "vocabulary": is_unigram.sum(),
        }
        return pa.Table.from_pylist(
            [{"shard": partial_counts["shard"][0].as_py(), **row}]
        )

    counts_df = texts.mapInArrow(count_ngrams, "shard long, keys binary, counts binary")
    num_tasks = max(
        min(num_shards, spark.sparkContext.defaultParallelism),
        text_bytes // _MOST_SHARD_TEXT,
    )
    partitioned_df = counts_df.withColumn(
        "task", (col("shard") % num_tasks).cast("int")
    ).repartitionById(num_tasks, "task")
    shards_df = partitioned_df.groupBy("task", "shard").applyInArrow(
        build_shard, f"{_SHARDS}, size long, n_tokens long, vocabulary long"
    )
    shards_df.write.parquet(f"{path}/shards")
    totals_df = (
        spark.read.schema(shards_df.schema)
        .parquet(f"{path}/shards")
        .groupBy()
        .sum("size", "n_tokens", "vocabulary")
    )
    metadata = ModelMetadata(
        order, base, num_shards, text_bytes, *totals_df.fillna(0).first()
    )
    (Location(spark, path) / "model.json").write_json(asdict(metadata))
    return LanguageModel(spark, path)


class LanguageModel:
    """An n-gram model saved at ``path`` by `train_language_model`."""

    def __init__(self, spark: SparkSession, path: str):
        self.facts = ModelMetadata(**(Location(spark, path) / "model.json").read_json())
        self._shards = spark.read.schema(_SHARDS).parquet(f"{path}/shards")

    def score(
        self,
        docs: DataFrame,
        text: str = "text",
        max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    ) -> DataFrame:
        """Add ``score``, the log10 probability of each full text, and its per-token ``perplexity``.

        ``n_tokens`` counts the words plus the end token, and ``n_known`` counts those seen in training.
        ``base_score`` is the log10 probability under a unigram model with exact counts.

        A null text is treated as empty. All rows are kept, identical texts get identical scores, and existing
        columns with the output names are overwritten. A very long text is processed on its own, using about
        60 bytes of memory per word per n-gram order.
        """
        can_broadcast = self.facts.model_bytes <= max_broadcast_bytes
        scored_df = (
            self._score_by_broadcast(docs, text)
            if can_broadcast
            else self._score_by_exchange(docs, text)
        )
        return scored_df.withColumn(
            "perplexity", F.pow(10.0, -col("score") / col("n_tokens"))
        )

    def _score_by_broadcast(self, docs: DataFrame, text: str) -> DataFrame:
        metadata = self.facts
        # Broadcast a plain tuple, since this package may not be importable on the executors.
        broadcast_shards = docs.sparkSession.sparkContext.broadcast(
            tuple(_Shards.of(self._shards.toLocalIterator(), metadata))
        )

        def score_batch(texts: pa.Array) -> list[np.ndarray]:
            return _score_texts(
                texts, _Shards(*broadcast_shards.value).look_up, metadata
            )

        return with_arrow_columns(docs, [sanitize_text(text)], _SCORES, score_batch)

    def _score_by_exchange(self, docs: DataFrame, text: str) -> DataFrame:
        metadata = self.facts
        text_bytes = _text_bytes(docs, text)
        # If the input is larger than the training corpus, salt the requests ("lane") and replicate each shard per salt.
        num_salts = max(
            math.ceil(text_bytes / max(metadata.text_bytes, _BLOCK_TEXT)), 1
        )
        distinct_texts = docs.select(sanitize_text(text).alias("text")).distinct()

        def assign_blocks() -> DataFrame:
            block_id = pmod(xxhash64("text"), lit(text_bytes // _BLOCK_TEXT + 1))
            return distinct_texts.select(block_id, "text", sha2("text", 256)).toDF(
                "block", "text", "digest"
            )

        def build_requests(block: pa.Table) -> pa.Table:
            keys = np.sort(
                Ngrams.of(block["text"].combine_chunks(), metadata.order).keys,
                axis=None,
            )
            keys = keys[is_run_start(keys)]
            shard_ids, offsets = _shard_boundaries(keys, metadata.shards)
            block_ids = pa.repeat(block["block"][0], len(shard_ids))
            return pa.table(
                {
                    "shard": shard_ids,
                    "block": block_ids,
                    "keys": to_binary_array(keys, offsets).cast(pa.binary()),
                }
            )

        def look_up_keys(requests: pa.Table, shard_rows: pa.Table) -> pa.Table:
            shard = _Shards.of(shard_rows.to_pylist(), metadata)
            results = [
                shard.look_up(np.frombuffer(keys.as_buffer(), np.uint64))
                for keys in requests["keys"]
            ]
            packed = [
                pa.array([arrays[i].tobytes() for arrays in results], pa.binary())
                for i in (0, 1)
            ]
            return pa.table(
                [requests["block"], requests["shard"], *packed],
                ["block", "shard", "levels", "counts"],
            )

        def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
            responses = responses.sort_by("shard")
            results = unpack(responses["levels"], np.int16), unpack(
                responses["counts"], np.int64
            )
            scores = _score_texts(
                block["text"].combine_chunks(), lambda _: results, metadata
            )
            return pa.table([block["digest"], *scores], ["digest", *_SCORE_NAMES])

        requests = (
            assign_blocks()
            .groupBy("block")
            .applyInArrow(build_requests, "shard long, block long, keys binary")
        )
        requests = requests.withColumn(
            "lane", (col("block") % num_salts).cast("int")
        ).groupBy("shard", "lane")
        replicated_shards = self._shards.withColumn(
            "lane", explode(sequence(lit(0), lit(num_salts - 1)))
        )
        responses = requests.cogroup(
            replicated_shards.groupBy("shard", "lane")
        ).applyInArrow(
            look_up_keys, "block long, shard long, levels binary, counts binary"
        )
        cogrouped = assign_blocks().groupBy("block").cogroup(responses.groupBy("block"))
        join_key = f"digest_{uuid.uuid4().hex}"
        scores_df = cogrouped.applyInArrow(
            score_block, f"digest string, {_SCORES}"
        ).withColumnRenamed("digest", join_key)
        keyed_docs = docs.withColumn(join_key, sha2(sanitize_text(text), 256)).drop(
            *_SCORE_NAMES
        )
        return keyed_docs.join(scores_df, join_key).drop(join_key)


def _text_bytes(docs: DataFrame, text: str) -> int:
    return docs.agg(F.sum(octet_length(col(text).cast("string")))).first()[0] or 0


def _shard_of(keys: np.ndarray, num_shards: int) -> np.ndarray:
    return ((keys >> np.uint64(32)) * np.uint64(num_shards) >> np.uint64(32)).view(
        np.int64
    )


def _shard_boundaries(
    keys: np.ndarray, num_shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shard ids of the sorted ``keys`` and the offsets of each shard's range."""
    shard_ids = _shard_of(keys, num_shards)
    starts = np.flatnonzero(is_run_start(shard_ids))
    return shard_ids[starts], np.append(starts, len(keys))


def _flush_counts(key_buffer: list[np.ndarray], num_shards: int) -> pa.RecordBatch:
    """Drain ``key_buffer`` into one row per shard, holding its distinct keys and their counts."""
    keys = np.concatenate(key_buffer)
    key_buffer.clear()
    keys.sort()
    starts = np.flatnonzero(is_run_start(keys))
    counts, keys = np.diff(starts, append=len(keys)).astype(np.uint32), keys[starts]
    shard_ids, offsets = _shard_boundaries(keys, num_shards)
    packed = [
        to_binary_array(values, offsets).cast(pa.binary()) for values in (keys, counts)
    ]
    return pa.record_batch([shard_ids, *packed], ["shard", "keys", "counts"])


def _score_texts(
    texts: pa.Array, lookup_fn: LookupFn, metadata: ModelMetadata
) -> list[np.ndarray]:
    """Compute the `_SCORES` columns. ``lookup_fn`` receives the distinct keys in ascending order."""
    ngrams = Ngrams.of(texts, metadata.order)
    keys, inverse = np.unique(ngrams.keys, return_inverse=True)
    unigram_counts = np.zeros(len(keys), np.int64)
    levels, unigram_counts[is_token(keys)] = lookup_fn(keys)
    train_stats = (metadata.train_tokens, metadata.vocabulary)
    unigram_counts = unigram_counts[inverse[0]]
    probs = unigram_probabilities(unigram_counts, *train_stats), ngrams.interpolated(
        dequantise(levels[inverse], metadata.base), *train_stats
    )
    num_known = ngrams.per_text(np.minimum(unigram_counts, 1))
    return [
        ngrams.lengths - 1,
        num_known,
        *[ngrams.per_text(np.log10(values)) for values in probs],
    ]
