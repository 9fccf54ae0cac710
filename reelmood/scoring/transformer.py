"""Scoring with a pretrained binary transformer classifier exported to ONNX.

Requires the optional packages ``onnxruntime`` and ``tokenizers`` on the executors.
"""

import json
from functools import partial
from pathlib import Path

import numpy as np
import pandas as pd

from reelmood.scoring.batch_model import BatchModelScorer
from reelmood.settings import MAX_TOKENS

INFERENCE_BATCH_SIZE = 32


class OnnxClassifier:
    """A sequence classifier from a folder with ``model.onnx``, ``tokenizer.json`` and a
    ``config.json`` whose ``id2label`` names the classes."""

    def __init__(self, model_dir: str) -> None:
        import onnxruntime
        from tokenizers import Tokenizer

        model_path = Path(model_dir)
        config = json.loads((model_path / "config.json").read_text(encoding="utf-8"))
        id2label = config["id2label"]
        self._labels = np.array(
            [id2label[str(i)].upper() for i in range(len(id2label))]
        )
        self._tokenizer = Tokenizer.from_file(str(model_path / "tokenizer.json"))
        self._tokenizer.enable_padding(pad_id=config.get("pad_token_id", 0))
        # Use a single thread, since Spark already runs one worker per core.
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        self._session = onnxruntime.InferenceSession(
            str(model_path / "model.onnx"), options
        )

    def __call__(self, texts: list[str], max_tokens: int) -> pd.DataFrame:
        self._tokenizer.enable_truncation(max_tokens)
        # Batch texts of similar length together to minimize padding.
        sorted_indices = np.argsort([len(text) for text in texts])
        logits = np.empty((len(texts), len(self._labels)))
        for start in range(0, len(texts), INFERENCE_BATCH_SIZE):
            batch_indices = sorted_indices[start : start + INFERENCE_BATCH_SIZE]
            logits[batch_indices] = self._logits([texts[i] for i in batch_indices])
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return pd.DataFrame(
            {
                "sentiment_label": self._labels[logits.argmax(axis=1)],
                "sentiment_score": 1 / exp_logits.sum(axis=1),
            }
        )

    def _logits(self, texts: list[str]) -> np.ndarray:
        encodings = self._tokenizer.encode_batch(texts)
        tensors = {
            "input_ids": [encoding.ids for encoding in encodings],
            "attention_mask": [encoding.attention_mask for encoding in encodings],
            "token_type_ids": [encoding.type_ids for encoding in encodings],
        }
        inputs = {
            model_input.name: np.array(tensors[model_input.name], dtype=np.int64)
            for model_input in self._session.get_inputs()
        }
        return self._session.run(None, inputs)[0]


def transformer_scorer(
    model_dir: str, max_tokens: int = MAX_TOKENS, partitions: int | None = None
) -> BatchModelScorer:
    """Create a scorer for the model in ``model_dir``, which must be readable by every executor.

    Use a shared mount, or ship the directory with ``--archives model.zip#model``.
    """
    return BatchModelScorer(
        partial(OnnxClassifier, model_dir), max_tokens, partitions=partitions
    )
