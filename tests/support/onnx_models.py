"""Single-operator ONNX models, encoded directly in the protobuf wire format."""

from collections.abc import Sequence

import numpy as np

_FLOAT, _INT64 = 1, 7


def _encode_varint(value: int) -> bytes:
    high_bits, low_bits = divmod(value, 128)
    return (
        bytes([low_bits + 128]) + _encode_varint(high_bits)
        if high_bits
        else bytes([low_bits])
    )


def _encode_field(field_number: int, value: int | str | bytes) -> bytes:
    if isinstance(value, int):
        return _encode_varint(8 * field_number) + _encode_varint(value)
    data = value.encode() if isinstance(value, str) else value
    return _encode_varint(8 * field_number + 2) + _encode_varint(len(data)) + data


def _encode_tensor_info(name: str, elem_type: int, shape: Sequence[int | str]) -> bytes:
    dims = b"".join(
        _encode_field(1, _encode_field(1 if isinstance(dim, int) else 2, dim))
        for dim in shape
    )
    return _encode_field(1, name) + _encode_field(
        2, _encode_field(1, _encode_field(1, elem_type) + _encode_field(2, dims))
    )


def _encode_model(
    op_type: str, inputs: Sequence[str], declarations: bytes, output_shape: Sequence
) -> bytes:
    node = (
        b"".join(_encode_field(1, name) for name in inputs)
        + _encode_field(2, "out")
        + _encode_field(4, op_type)
    )
    output = _encode_field(12, _encode_tensor_info("out", _FLOAT, output_shape))
    graph = _encode_field(1, node) + _encode_field(2, "graph") + declarations + output
    return (
        _encode_field(1, 8)
        + _encode_field(7, graph)
        + _encode_field(8, _encode_field(2, 13))
    )


def build_mean_colour_model(image_size: int) -> bytes:
    """Build a model that computes the per-channel mean of channels-first images."""
    graph_input = _encode_field(
        11, _encode_tensor_info("photos", _FLOAT, ["n", 3, image_size, image_size])
    )
    return _encode_model("GlobalAveragePool", ["photos"], graph_input, ["n", 3, 1, 1])


def build_token_lookup_model(embeddings: np.ndarray) -> bytes:
    """Build a model that maps each token ID to its row in the embedding table."""
    initializer = b"".join(
        _encode_field(1, dim) for dim in embeddings.shape
    ) + _encode_field(2, _FLOAT)
    initializer += _encode_field(8, "table") + _encode_field(
        9, embeddings.astype("<f4").tobytes()
    )
    graph_input = _encode_field(
        11, _encode_tensor_info("input_ids", _INT64, ["n", "tokens"])
    )
    output_shape = ["n", "tokens", embeddings.shape[1]]
    return _encode_model(
        "Gather",
        ["table", "input_ids"],
        _encode_field(5, initializer) + graph_input,
        output_shape,
    )
