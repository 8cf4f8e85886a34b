"""Tests for sentence encoding, using a stub model that only looks up an embedding for each token."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from marquee.models.sentences import WINDOW_TOKENS, token_vector_sums
from marquee.operators.small_tables import create_small_df
from tests.support.compare import index_by_key

pytest.importorskip("onnxruntime")
tokenizers = pytest.importorskip("tokenizers")


def encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + encode_varint(value >> 7)
    )


def encode_protobuf_message(*fields: tuple[int, int | bytes]) -> bytes:
    """Encode (field number, value) pairs in the protobuf wire format used by ONNX files."""
    return b"".join(
        (
            encode_varint(field_number << 3) + encode_varint(value)
            if isinstance(value, int)
            else encode_varint(field_number << 3 | 2)
            + encode_varint(len(value))
            + value
        )
        for field_number, value in fields
    )


def build_onnx_lookup_model(embeddings: np.ndarray) -> bytes:
    """Build a serialized ONNX model with a single Gather(vectors, input_ids) node."""
    float_type, int64_type = 1, 7

    def encode_value_info(name: bytes, element_type: int) -> bytes:
        return encode_protobuf_message(
            (1, name),
            (
                2,
                encode_protobuf_message(
                    (1, encode_protobuf_message((1, element_type)))
                ),
            ),
        )

    node = encode_protobuf_message(
        (1, b"vectors"), (1, b"input_ids"), (2, b"tokens"), (4, b"Gather")
    )
    initializer = encode_protobuf_message(
        *((1, size) for size in embeddings.shape),
        (2, float_type),
        (8, b"vectors"),
        (9, embeddings.tobytes())
    )
    io_fields = (11, encode_value_info(b"input_ids", int64_type)), (
        12,
        encode_value_info(b"tokens", float_type),
    )
    return encode_protobuf_message(
        (1, 8),
        (
            7,
            encode_protobuf_message(
                (1, node), (2, b"lookup"), (5, initializer), *io_fields
            ),
        ),
        (8, encode_protobuf_message((2, 13))),
    )


def test_vector_sums_include_all_tokens_of_long_text_and_exclude_padding(
    spark, tmp_path
):
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordLevel({"?": 0, "calm": 1, "storm": 2}, unk_token="?")
    )
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    (tmp_path / "model.onnx").write_bytes(
        build_onnx_lookup_model(np.eye(3, dtype=np.float32))
    )

    texts = [
        (1, "calm " * (3 * WINDOW_TOKENS) + "storm"),
        (2, "storm warning"),
        (3, None),
    ]
    sums = token_vector_sums(spark, col("text"), 3, str(tmp_path))
    actual = index_by_key(
        create_small_df(spark, texts, "id int, text string").withColumn("sum", sums),
        "id",
        "sum",
    )
    assert actual == {1: [0, 3 * WINDOW_TOKENS, 1], 2: [1, 0, 1], 3: [0, 0, 0]}
