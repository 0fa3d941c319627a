"""A minimal ONNX attention model for tests, encoded directly in the protobuf wire format."""

import numpy as np

_FLOAT, _INT64 = 1, 7


def attention_logits(
    embeddings: np.ndarray, salience: np.ndarray, token_ids: list[int]
) -> np.ndarray:
    """Return the expected logits for one text: the softmax-weighted mean of its embeddings."""
    weights = np.exp(salience[token_ids])
    return weights @ embeddings[token_ids] / weights.sum()


def build_attention_graph(embeddings: np.ndarray, salience: np.ndarray) -> bytes:
    nodes = [
        _encode_node("Add", ["input_ids", "token_type_ids"], "ids"),
        _encode_node("Gather", ["embeddings", "ids"], "states"),
        _encode_node("Gather", ["salience", "ids"], "raw"),
        _encode_node("Gather", ["padding_penalty", "attention_mask"], "penalty"),
        _encode_node("Add", ["raw", "penalty"], "masked"),
        _encode_node("Softmax", ["masked"], "weights"),
        _encode_node("Einsum", ["weights", "states"], "logits")
        + _encode_fields(
            (5, _encode_fields((1, "equation"), (4, "bt,btc->bc"), (20, 3)))
        ),
    ]
    initializers = {
        "embeddings": embeddings,
        "salience": salience,
        "padding_penalty": [-1e9, 0],
    }
    graph = _encode_fields(
        *((1, node) for node in nodes),
        (2, "attention"),
        *(
            (5, _encode_tensor(name, np.asarray(values, "<f4")))
            for name, values in initializers.items()
        ),
        *(
            (11, _encode_value_info(name, _INT64))
            for name in ("input_ids", "attention_mask", "token_type_ids")
        ),
        (12, _encode_value_info("logits", _FLOAT)),
    )
    return _encode_fields((1, 8), (7, graph), (8, _encode_fields((2, 13))))


def _encode_node(op_type: str, inputs: list[str], output: str) -> bytes:
    return _encode_fields(*((1, name) for name in inputs), (2, output), (4, op_type))


def _encode_tensor(name: str, values: np.ndarray) -> bytes:
    dimensions = [(1, size) for size in values.shape]
    return _encode_fields(*dimensions, (2, _FLOAT), (8, name), (9, values.tobytes()))


def _encode_value_info(name: str, element_type: int) -> bytes:
    return _encode_fields(
        (1, name), (2, _encode_fields((1, _encode_fields((1, element_type)))))
    )


def _encode_fields(*fields: tuple[int, int | str | bytes]) -> bytes:
    message = b""
    for field_number, value in fields:
        if isinstance(value, int):
            message += _encode_varint(field_number << 3) + _encode_varint(value)
        else:
            payload = value.encode() if isinstance(value, str) else value
            message += (
                _encode_varint(field_number << 3 | 2)
                + _encode_varint(len(payload))
                + payload
            )
    return message


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
