"""An embedder backed by an ONNX sentence encoder. Requires the ``onnx`` extra on executors."""

import hashlib
from pathlib import Path

import numpy as np
from pyspark.sql import SparkSession

from runlore.errors import MissingInputError
from runlore.operators.embedding import Embedder, TextModel, make_custom_embedder

# The ONNX single-file size limit, which also bounds the broadcast size.
MAX_MODEL_BYTES = 2 << 30


def load_onnx_embedder(
    spark: SparkSession, model_dir: str, window: int = 512
) -> Embedder:
    """The encoder in a local folder with ``model.onnx`` and ``tokenizer.json``.

    The model's first output must have one vector per token; a text's vector is their mean. A text
    of more than ``window`` tokens is encoded in several windows, so all of it counts. The
    embedder is named after the files' contents, so a changed model gets an index of its own.
    """
    paths = [Path(model_dir, name) for name in ("model.onnx", "tokenizer.json")]
    if not all(
        path.is_file() and path.stat().st_size <= MAX_MODEL_BYTES for path in paths
    ):
        raise MissingInputError(
            f"{model_dir} must hold model.onnx and tokenizer.json, up to 2 GB."
        )
    model_bytes, tokenizer_json = (path.read_bytes() for path in paths)
    name = (
        f"onnx_{hashlib.sha256(model_bytes + tokenizer_json).hexdigest()[:12]}_{window}"
    )
    dimensions = _load(model_bytes, tokenizer_json, window)(["probe"]).shape[1]
    model_broadcast = spark.sparkContext.broadcast((model_bytes, tokenizer_json))
    return make_custom_embedder(
        name, dimensions, lambda: _load(*model_broadcast.value, window)
    )


def _load(model_bytes: bytes, tokenizer_json: bytes, window: int) -> TextModel:
    import onnxruntime
    from tokenizers import Tokenizer

    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = 1
    session = onnxruntime.InferenceSession(model_bytes, options)
    tokenizer = Tokenizer.from_buffer(tokenizer_json)
    tokenizer.enable_truncation(window)
    tokenizer.no_padding()

    def embed(texts: list[str]) -> np.ndarray:
        encodings = map(tokenizer.encode, texts)
        windows = [
            (row, w.ids) for row, e in enumerate(encodings) for w in (e, *e.overflowing)
        ]
        lengths = np.array([len(ids) for _, ids in windows])
        mask = np.arange(max(lengths.max(), 1)) < lengths[:, None]
        ids = np.zeros(mask.shape, np.int64)
        ids[mask] = [token for _, tokens in windows for token in tokens]
        inputs = {
            "input_ids": ids,
            "attention_mask": mask * 1,
            "token_type_ids": ids * 0,
        }
        token_vectors = session.run(
            None, {i.name: inputs[i.name] for i in session.get_inputs()}
        )[0]
        text_offsets = np.unique([row for row, _ in windows], return_index=True)[1]
        sums = np.add.reduceat(
            (token_vectors * mask[:, :, None]).sum(axis=1), text_offsets
        )
        return sums / np.maximum(np.add.reduceat(lengths, text_offsets), 1)[:, None]

    return embed
