"""Sentiment model backed by a pretrained binary classification transformer exported to ONNX."""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import onnxruntime
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from nudgescan.sentiment.model import MAX_TOKENS, SentimentModel
from nudgescan.storage.files import join_path
from nudgescan.workers import register_module_by_value

register_module_by_value(__name__)

MODEL_FILE = "model.onnx"
TOKENIZER_FILE = "tokenizer.json"
MAX_FILE_BYTES = 900 * 2**20
# Attention is quadratic in sequence length; larger batches no longer fit in the CPU cache.
TOKENS_PER_CALL = 1024

_INPUT_TYPES = {"tensor(int64)": np.int64, "tensor(int32)": np.int32}


def build_transformer_model(
    files_df: DataFrame, max_file_bytes: int = MAX_FILE_BYTES
) -> SentimentModel:
    """The model in rows of ``file_name`` and ``content`` for ``model.onnx`` and ``tokenizer.json``.

    The graph takes ``input_ids`` and ``attention_mask``, and may take ``token_type_ids``. Its first
    output is the two logits. The weights are broadcast, and loaded once per task, so a file of more
    than ``max_file_bytes`` is refused.
    """
    tokenizer = Tokenizer.from_buffer(
        _read_file_content(files_df, TOKENIZER_FILE, max_file_bytes)
    )
    broadcast_graph = files_df.sparkSession.sparkContext.broadcast(
        _read_file_content(files_df, MODEL_FILE, max_file_bytes)
    )
    return SentimentModel(PretrainedEncoder(tokenizer), OnnxScorer(broadcast_graph))


def read_model_files(spark: SparkSession, model_dir: str) -> DataFrame:
    """Read the model and tokenizer files in ``model_dir`` for :func:`build_transformer_model`."""
    paths = [
        join_path(model_dir, file_name) for file_name in (MODEL_FILE, TOKENIZER_FILE)
    ]
    return (
        spark.read.format("binaryFile")
        .load(paths)
        .select("_metadata.file_name", "content")
    )


class PretrainedEncoder:
    """Wraps a pretrained tokenizer, truncating to the model's maximum sequence length."""

    def __init__(self, tokenizer: Tokenizer, max_tokens: int = MAX_TOKENS) -> None:
        tokenizer.no_padding()
        tokenizer.enable_truncation(max_tokens)
        self._tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> tuple[pa.ListArray, np.ndarray]:
        """Return the token IDs and truncation flag for each text."""
        ids, truncated = [], []
        for text in texts.to_pylist():
            # encode_batch_fast skips offset tracking; one text per call keeps it on the task's core.
            (encoding,) = self._tokenizer.encode_batch_fast([text])
            ids.append(encoding.ids)
            truncated.append(bool(encoding.overflowing))
        return pa.array(ids, pa.list_(pa.int64())), np.array(truncated, bool)


class OnnxScorer:
    """Runs ONNX inference on the task's cores, using padded batches of similar-length sequences."""

    def __init__(self, broadcast_graph: Broadcast) -> None:
        self._graph = broadcast_graph

    def open(self) -> Callable[[pa.ListArray], np.ndarray]:
        """Load the graph and return the scoring function."""
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = TaskContext.get().cpus()
        session = onnxruntime.InferenceSession(
            self._graph.value, options, providers=["CPUExecutionProvider"]
        )
        return partial(_logits, session)


def _logits(session: onnxruntime.InferenceSession, ids: pa.ListArray) -> np.ndarray:
    lengths = ids.value_lengths().to_numpy()
    logits = np.empty((len(ids), 2))
    for batch_indices in _batch_by_length(lengths):
        attention_mask = (
            np.arange(lengths[batch_indices].max()) < lengths[batch_indices, None]
        )
        padded_ids = np.zeros(attention_mask.shape, np.int64)
        padded_ids[attention_mask] = ids.take(batch_indices).flatten().to_numpy()
        available_inputs = {
            "input_ids": padded_ids,
            "attention_mask": attention_mask,
            "token_type_ids": np.zeros_like(padded_ids),
        }
        inputs = {
            input_spec.name: available_inputs[input_spec.name].astype(
                _INPUT_TYPES[input_spec.type]
            )
            for input_spec in session.get_inputs()
        }
        output = session.run(None, inputs)[0]
        if output.shape != (len(batch_indices), 2):
            raise ValueError(
                f"expected two logits per text, got the shape {output.shape}"
            )
        logits[batch_indices] = output
    return logits


def _batch_by_length(lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Yield index batches of similar-length texts, sized to fit ``TOKENS_PER_CALL`` when padded."""
    remaining_indices = np.argsort(-lengths, kind="stable")
    while len(remaining_indices):
        batch_size = max(TOKENS_PER_CALL // max(lengths[remaining_indices[0]], 1), 1)
        yield remaining_indices[:batch_size]
        remaining_indices = remaining_indices[batch_size:]


def _read_file_content(files_df: DataFrame, file_name: str, max_bytes: int) -> bytes:
    content_within_limit = F.when(F.length("content") <= max_bytes, F.col("content"))
    row = (
        files_df.filter(F.col("file_name") == file_name)
        .select(content_within_limit)
        .first()
    )
    if row is None:
        raise FileNotFoundError(f"the model has no {file_name}")
    if row[0] is None:
        raise ValueError(
            f"{file_name} is over {max_bytes:,} bytes, too large to broadcast"
        )
    return bytes(row[0])
