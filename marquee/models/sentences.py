"""Text embeddings. Each text is encoded as the sum of its token vectors, so texts can be pooled by addition."""

from collections.abc import Iterator
from pathlib import PurePosixPath

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    lit,
    lower,
    regexp_extract_all,
    transform,
    xxhash64,
)

from marquee.functions.vectors import from_matrix
from marquee.sources.files import Location
from marquee.sources.tables import MissingInputError

MODEL_FILES = ("model.onnx", "tokenizer.json")

# Longer texts are split into consecutive windows of this many tokens.
WINDOW_TOKENS = 256
_WINDOWS_PER_BATCH = 32


def token_vector_sums(
    spark: SparkSession, text: Column, length: int, model_dir: str
) -> Column:
    """Sum the model's token embeddings for each text. Null text yields a zero vector.

    `model_dir` must be on the shared file system and contain a transformer's `model.onnx` and `tokenizer.json`. The
    model's first output must have one embedding per token.
    """
    if missing_files := [
        name
        for name in MODEL_FILES
        if not Location(spark, f"{model_dir}/{name}").exists()
    ]:
        raise MissingInputError(
            f"{model_dir} is no sentence model: it lacks {', '.join(missing_files)}"
        )
    spark.sparkContext.addFile(str(model_dir), recursive=True)
    return _model_token_sums(text, length, PurePosixPath(model_dir).name)


def hashed_word_sums(text: Column, length: int) -> Column:
    """Encode each text's word counts using signed feature hashing. Null text yields a zero vector."""

    def count_hashes(batch: pa.Array) -> pa.Array:
        sums = np.zeros((len(batch), length))
        hashes = batch.flatten().to_numpy()
        np.add.at(
            sums,
            (batch.value_parent_indices().to_numpy(), hashes % length),
            np.where(hashes < 0, -1.0, 1.0),
        )
        return from_matrix(sums)

    words = regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}]+|\P{IsWhite_Space}"), 0)
    return arrow_udf(count_hashes, "array<double>")(
        transform(words, lambda word: xxhash64(word))
    )


def _model_token_sums(text: Column, length: int, model_name: str) -> Column:
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # These optional dependencies are only needed on executors that run inference.
        import onnxruntime
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(SparkFiles.get(f"{model_name}/tokenizer.json"))
        tokenizer.no_padding()
        tokenizer.enable_truncation(WINDOW_TOKENS)
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        model = onnxruntime.InferenceSession(
            SparkFiles.get(f"{model_name}/model.onnx"), options
        )
        for batch in batches:
            encodings = [
                (row, tokenizer.encode(text))
                for row, text in enumerate(batch.to_pylist())
                if text
            ]
            windows = [
                (row, window.ids)
                for row, encoding in encodings
                for window in (encoding, *encoding.overflowing)
            ]
            windows.sort(key=lambda window: len(window[1]))
            sums = np.zeros((len(batch), length))
            for start in range(0, len(windows), _WINDOWS_PER_BATCH):
                row_indices, token_ids = zip(
                    *windows[start : start + _WINDOWS_PER_BATCH], strict=True
                )
                np.add.at(sums, list(row_indices), _run_model(model, token_ids))
            yield from_matrix(sums)

    return arrow_udf(encode, "array<double>")(text)


def _run_model(model, windows: tuple[list[int], ...]) -> np.ndarray:
    lengths = np.array([len(window) for window in windows])
    mask = np.arange(lengths.max()) < lengths[:, None]
    ids = np.zeros(mask.shape, dtype=np.int64)
    ids[mask] = np.concatenate(windows)
    inputs = {
        "input_ids": ids,
        "attention_mask": mask.astype(np.int64),
        "token_type_ids": np.zeros_like(ids),
    }
    token_embeddings = model.run(
        None, {spec.name: inputs[spec.name] for spec in model.get_inputs()}
    )[0]
    return (token_embeddings * mask[:, :, None]).sum(axis=1, dtype=np.float64)
