"""Result objects of an upload, with every value as the text it had in the JSON, and what else it holds.

One reading of a message gives both, so each element of an array is either a
result or a reject.
"""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T


class _Number(str):
    """A JSON number as written."""


class _Integer(_Number):
    """A JSON number without fraction or exponent."""


def _refuse(constant: str):
    raise ValueError(f"{constant} is not JSON")


_DECODER = json.JSONDecoder(parse_float=_Number, parse_int=_Integer, parse_constant=_refuse)


def _compact(value) -> str:
    """``value`` as compact JSON, numbers as written."""
    if isinstance(value, _Number):
        return str(value)
    if isinstance(value, dict):
        return "{" + ",".join(f"{_compact(k)}:{_compact(v)}" for k, v in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(_compact, value)) + "]"
    return json.dumps(value, ensure_ascii=False)


def _text(value) -> str | None:
    text = value if value is None or isinstance(value, str) else _compact(value)
    if text is not None and not text.isascii():
        # Half of an escaped surrogate pair is no character.
        text = text.encode("utf-16", "surrogatepass").decode("utf-16", "replace")
    return text


def read_upload(value: str | None) -> tuple[list[dict], list[dict]]:
    """The objects of a JSON array, and the rejects: ``pos`` and ``reason``.

    Objects come with their places in the array. Of a repeated key the last value
    counts; ``integers`` names the keys whose value is a JSON integer. An array's
    other elements are rejected as ``not_object``. Anything but an array is
    rejected whole, without a place: as ``null``, ``blank``, ``malformed`` or
    ``not_array``.
    """
    whole = lambda reason: ([], [{"pos": None, "reason": reason}])
    if value is None:
        return whole("null")
    if not value.strip():
        return whole("blank")
    try:
        elements = _DECODER.decode(value)
        if not isinstance(elements, list):
            return whole("not_array")
        results = [
            {
                "pos": pos,
                "fields": [(_text(k), _text(v)) for k, v in element.items()],
                "integers": [_text(k) for k, v in element.items() if isinstance(v, _Integer)],
            }
            for pos, element in enumerate(elements)
            if isinstance(element, dict)
        ]
        return results, [{"pos": pos, "reason": "not_object"} for pos, element in enumerate(elements) if not isinstance(element, dict)]
    except (ValueError, RecursionError):
        return whole("malformed")


_ARROW_TYPE = pa.list_(pa.struct([("pos", pa.int32()), ("fields", pa.map_(pa.string(), pa.string())), ("integers", pa.list_(pa.string()))]))
_TYPE = T.ArrayType(
    T.StructType().add("pos", "integer").add("fields", T.MapType(T.StringType(), T.StringType())).add("integers", T.ArrayType(T.StringType()))
)


@F.arrow_udf(_TYPE)
def result_objects_column(values: pa.Array) -> pa.Array:
    """The result objects of each message value."""
    return pa.array([read_upload(v.as_py())[0] for v in values], _ARROW_TYPE)


@F.arrow_udf(T.ArrayType(T.StructType().add("pos", "integer").add("reason", "string")))
def rejects_column(values: pa.Array) -> pa.Array:
    """What each message value holds beside result objects."""
    return pa.array([read_upload(v.as_py())[1] for v in values], pa.list_(pa.struct([("pos", pa.int32()), ("reason", pa.string())])))
