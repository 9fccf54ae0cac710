"""Write a minimal test classifier using the directory layout of an exported transformer.

The model sums one pair of logits per unmasked token. It is serialized by hand because the tests
have ONNX Runtime but no graph-building library; the numeric tags are protobuf field numbers.
"""

import json
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer, models, normalizers, pre_tokenizers

FLOAT, INT64, INT_ATTRIBUTE = 1, 7, 2


def write_classifier(model_dir: Path, logits: dict[str, tuple[float, float]]) -> str:
    """Write a model that sums per-word (NEGATIVE, POSITIVE) logits and return its directory."""
    # Give the padding token a large logit so that an incorrect attention mask fails the tests.
    logits = {"[PAD]": (50.0, 0.0), "[UNK]": (0.0, 0.0), **logits}
    vocabulary = {word: token_id for token_id, word in enumerate(logits)}
    tokenizer = Tokenizer(models.WordLevel(vocabulary, unk_token="[UNK]"))
    tokenizer.normalizer = normalizers.Lowercase()
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.save(str(model_dir / "tokenizer.json"))
    (model_dir / "config.json").write_text(
        json.dumps({"id2label": {0: "negative", 1: "positive"}})
    )

    graph = _encode_message(
        (1, _encode_node("Gather", ["table", "input_ids"], "per_token")),
        (1, _encode_node("Cast", ["attention_mask"], "flat_mask", to=FLOAT)),
        (1, _encode_node("Unsqueeze", ["flat_mask", "last_axis"], "mask")),
        (1, _encode_node("Mul", ["per_token", "mask"], "masked")),
        (1, _encode_node("ReduceSum", ["masked", "token_axis"], "logits", keepdims=0)),
        (2, "tiny"),
        (
            5,
            _encode_tensor(
                "table", FLOAT, np.array(list(logits.values()), dtype="<f4")
            ),
        ),
        (5, _encode_tensor("token_axis", INT64, np.array([1], dtype="<i8"))),
        (5, _encode_tensor("last_axis", INT64, np.array([2], dtype="<i8"))),
        (11, _encode_value_info("input_ids", INT64)),
        (11, _encode_value_info("attention_mask", INT64)),
        (12, _encode_value_info("logits", FLOAT)),
    )
    (model_dir / "model.onnx").write_bytes(
        _encode_message((1, 8), (7, graph), (8, _encode_message((2, 13))))
    )
    return str(model_dir)


def _encode_node(
    op_type: str, inputs: list[str], output: str, **attributes: int
) -> bytes:
    encoded_attrs = [
        _encode_message((1, name), (3, value), (20, INT_ATTRIBUTE))
        for name, value in attributes.items()
    ]
    fields = [*((1, name) for name in inputs), (2, output), (4, op_type)]
    return _encode_message(*fields, *((5, attr) for attr in encoded_attrs))


def _encode_tensor(name: str, kind: int, values: np.ndarray) -> bytes:
    shape = [(1, size) for size in values.shape]
    return _encode_message(*shape, (2, kind), (8, name), (9, values.tobytes()))


def _encode_value_info(name: str, kind: int) -> bytes:
    return _encode_message(
        (1, name), (2, _encode_message((1, _encode_message((1, kind)))))
    )


def _encode_message(*fields: tuple[int, int | str | bytes]) -> bytes:
    encoded = b""
    for number, value in fields:
        if isinstance(value, int):
            encoded += _encode_varint(number << 3) + _encode_varint(value)
        else:
            data = value.encode() if isinstance(value, str) else value
            encoded += (
                _encode_varint(number << 3 | 2) + _encode_varint(len(data)) + data
            )
    return encoded


def _encode_varint(number: int) -> bytes:
    return (
        bytes([number])
        if number < 128
        else bytes([number & 127 | 128]) + _encode_varint(number >> 7)
    )
