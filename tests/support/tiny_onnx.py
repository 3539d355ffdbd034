"""Write a minimal ONNX text model with synthetic weights, since a real model cannot ship with the tests."""

import numpy as np

VOCABULARY = ["[UNK]", "[CLS]", "good", "bad"]
TOKEN_VECTORS = np.array([[0, 0], [0, 0], [0, 1], [1, 0]], dtype=np.float32)

_FLOAT, _INT64 = 1, 7


def _encode_varint(value):
    return (
        bytes([value])
        if value < 128
        else bytes([value % 128 + 128]) + _encode_varint(value // 128)
    )


def _encode_message(*fields):
    """Encode (field number, value) pairs as a protobuf message. Values may be int, str or bytes."""
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += _encode_varint(field_number * 8) + _encode_varint(value)
        else:
            data = value.encode() if isinstance(value, str) else value
            encoded += (
                _encode_varint(field_number * 8 + 2) + _encode_varint(len(data)) + data
            )
    return encoded


def _encode_tensor(name, array, element_type):
    return _encode_message(
        *[(1, size) for size in array.shape],
        (2, element_type),
        (8, name),
        (9, array.tobytes())
    )


def _encode_value_info(name, element_type):
    return _encode_message(
        (1, name), (2, _encode_message((1, _encode_message((1, element_type)))))
    )


def write_model(model_dir, *, pooled):
    """Write a tokenizer and a model that outputs token embeddings or, if ``pooled``, their sum as two logits."""
    from tokenizers import Tokenizer, models, pre_tokenizers, processors

    tokenizer = Tokenizer(
        models.WordLevel(
            {token: token_id for token_id, token in enumerate(VOCABULARY)}, "[UNK]"
        )
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.post_processor = processors.TemplateProcessing(
        "[CLS] $A", special_tokens=[("[CLS]", 1)]
    )
    tokenizer.save(str(model_dir / "tokenizer.json"))

    keepdims_attr = _encode_message((1, "keepdims"), (3, 0), (20, 2))
    graph = _encode_message(
        (
            1,
            _encode_message(
                (1, "table"), (1, "input_ids"), (2, "tokens"), (4, "Gather")
            ),
        ),
        (
            1,
            _encode_message(
                (1, "tokens"),
                (1, "axes"),
                (2, "logits"),
                (4, "ReduceSum"),
                (5, keepdims_attr),
            ),
        ),
        (2, "tiny"),
        (5, _encode_tensor("table", TOKEN_VECTORS, _FLOAT)),
        (5, _encode_tensor("axes", np.array([1], dtype=np.int64), _INT64)),
        (11, _encode_value_info("input_ids", _INT64)),
        (11, _encode_value_info("attention_mask", _INT64)),
        (12, _encode_value_info("logits" if pooled else "tokens", _FLOAT)),
    )
    (model_dir / "model.onnx").write_bytes(
        _encode_message((1, 8), (7, graph), (8, _encode_message((2, 13))))
    )
    return str(model_dir)
