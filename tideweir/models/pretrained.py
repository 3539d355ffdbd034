"""Adapters for user-supplied pretrained models. No weights ship with this library.

A *loader* is a zero-argument function that returns a predictor for an array of texts. Each Python
worker calls it once and caches the predictor.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import Column
from pyspark.sql.types import ArrayType, DoubleType, FloatType

from tideweir.models.encoders import Encoder
from tideweir.models.sentiment import SentimentModel, from_probability

Predictor = Callable[[np.ndarray], np.ndarray]
Loader = Callable[[], Predictor]

BATCH_TEXTS = 64


def batch_scorer(
    loader: Loader, batch_size: int = BATCH_TEXTS
) -> Callable[[Column], Column]:
    """Build a scoring UDF from a predictor that returns one probability per text, such as a spam model."""
    return predict_batch_udf(loader, return_type=DoubleType(), batch_size=batch_size)


def batch_encoder(
    loader: Loader, dimension: int, batch_size: int = BATCH_TEXTS
) -> Encoder:
    """Build an encoder from a predictor that returns a matrix with one row per text."""
    return Encoder(
        dimension,
        predict_batch_udf(
            loader, return_type=ArrayType(FloatType()), batch_size=batch_size
        ),
    )


@dataclass(frozen=True)
class OnnxTextModel:
    """A transformer exported as ``model.onnx`` and ``tokenizer.json``, in a folder that executors can open.

    A text longer than ``window_tokens`` is not cut off: it runs as several windows, whose outputs are
    averaged by their length. Needs the ``onnxruntime`` and ``tokenizers`` packages on the executors.
    """

    folder: str
    window_tokens: int = 256

    def as_sentiment_model(self, positive_class: int = 1) -> SentimentModel:
        """Return a sentiment model. The first ONNX output must contain one logit per class."""

        def positive_probability(logits: np.ndarray, _: np.ndarray) -> np.ndarray:
            exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
            return exp_logits[:, positive_class] / exp_logits.sum(axis=1)

        return from_probability(
            batch_scorer(lambda: self._predictor(positive_probability))
        )

    def as_encoder(self, dimension: int) -> Encoder:
        """Return a mean-pooling encoder. The first ONNX output must contain one embedding per token."""

        def mean_pool(embeddings: np.ndarray, mask: np.ndarray) -> np.ndarray:
            return (embeddings * mask[:, :, None]).sum(axis=1) / np.maximum(
                mask.sum(axis=1, keepdims=True), 1
            )

        return batch_encoder(lambda: self._predictor(mean_pool), dimension)

    def _predictor(
        self, postprocess: Callable[[np.ndarray, np.ndarray], np.ndarray]
    ) -> Predictor:
        import onnxruntime
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(f"{self.folder}/tokenizer.json")
        tokenizer.no_padding()
        tokenizer.no_truncation()
        max_content_tokens = self.window_tokens - tokenizer.num_special_tokens_to_add(
            False
        )
        # Use a single thread, since Spark already runs one task per core.
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        session = onnxruntime.InferenceSession(f"{self.folder}/model.onnx", options)
        input_names = [model_input.name for model_input in session.get_inputs()]

        def tokenize_into_windows(text: str) -> list[list[int]]:
            tokens = tokenizer.encode(text, add_special_tokens=False)
            tokens.truncate(max_content_tokens)
            encoding = tokenizer.post_process(tokens)
            return [window.ids for window in (encoding, *encoding.overflowing)]

        def run_inference(windows: list[list[int]]) -> np.ndarray:
            lengths = np.array([len(window) for window in windows])
            mask = np.arange(max(lengths.max(), 1)) < lengths[:, None]
            ids = np.zeros(mask.shape, dtype=np.int64)
            ids[mask] = [token for window in windows for token in window]
            feed = {
                "input_ids": ids,
                "attention_mask": mask.astype(np.int64),
                "token_type_ids": np.zeros_like(ids),
            }
            return postprocess(
                session.run(None, {key: feed[key] for key in input_names})[0].astype(
                    np.float64
                ),
                mask,
            )

        def predict(texts: np.ndarray) -> np.ndarray:
            windows_per_text = [tokenize_into_windows(text) for text in texts]
            windows = [
                window for text_windows in windows_per_text for window in text_windows
            ]
            batches = [
                windows[start : start + BATCH_TEXTS]
                for start in range(0, len(windows), BATCH_TEXTS)
            ]
            outputs = np.concatenate([run_inference(batch) for batch in batches])
            weights = np.array([max(len(window), 1) for window in windows])
            offsets = np.cumsum([0, *map(len, windows_per_text[:-1])])
            return (
                np.add.reduceat(outputs.T * weights, offsets, axis=-1)
                / np.add.reduceat(weights, offsets)
            ).T

        return predict
