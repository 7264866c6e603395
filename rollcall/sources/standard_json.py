"""Standard JSON decoding without the usual parser limits on nesting depth and number length."""

import json
import math
import re
import sys

from pyspark import cloudpickle
from pyspark.sql.types import DataType, StructType

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_WHITESPACE = re.compile(r"[ \t\n\r]*")
_CONTAINERS = {"{": dict, "[": list}
_CLOSING_BRACKETS = {dict: "}", list: "]"}


class ObjectDecoder(json.JSONDecoder):
    """Decoder for JSON objects.

    Integers that overflow 64 bits are parsed as floats, and duplicate keys keep their last value.
    """

    def __init__(self) -> None:
        json.JSONDecoder.__init__(
            self, parse_int=_parse_int, parse_constant=_reject_constant
        )

    def object_in(self, line: str) -> dict | None:
        """Decode ``line``, returning None unless it is exactly one valid JSON object."""
        try:
            try:
                value = self.decode(line)
            except RecursionError:
                value = self._decode_with_stack(line)
        except ValueError:
            return None
        return value if isinstance(value, dict) else None

    def _decode_with_stack(self, line: str) -> object:
        def consume_token(token: str, pos: int) -> int:
            pos = _WHITESPACE.match(line, pos).end()
            if not line.startswith(token, pos):
                raise ValueError(f"expected {token} at {pos}")
            return _WHITESPACE.match(line, pos + len(token)).end()

        def read_value(pos: int) -> tuple[object, int]:
            container_type = _CONTAINERS.get(line[pos : pos + 1])
            value, pos = (
                (container_type(), pos + 1)
                if container_type
                else self.raw_decode(line, pos)
            )
            return value, consume_token("", pos)

        stack, pos = [[]], consume_token("", 0)
        while True:
            value, pos = read_value(pos)
            if isinstance(stack[-1], list):
                stack[-1].append(value)
            elif isinstance(key := value, str):
                value, pos = read_value(consume_token(":", pos))
                stack[-1][key] = value
            else:
                raise ValueError(f"expected a name before {pos}")
            if type(value) in _CLOSING_BRACKETS:
                stack.append(value)
                if not line.startswith(_CLOSING_BRACKETS[type(value)], pos):
                    continue
            while len(stack) > 1 and not line.startswith(",", pos):
                pos = consume_token(_CLOSING_BRACKETS[type(stack.pop())], pos)
            if len(stack) == 1:
                if pos < len(line):
                    raise ValueError(f"text after the value at {pos}")
                return stack[0][0]
            pos = consume_token(",", pos)


def prune_to_schema(value: object, data_type: DataType) -> str:
    """Serialize ``value`` to JSON, keeping only what validation against ``data_type`` needs."""
    if isinstance(value, dict):
        fields = data_type.fields if isinstance(data_type, StructType) else []
        members = (
            f"{json.dumps(field.name)}:{prune_to_schema(value[field.name], field.dataType)}"
            for field in fields
            if field.name in value
        )
        return "{" + ",".join(members) + "}"
    if isinstance(value, float) and math.isinf(value):
        return "1e999" if value > 0 else "-1e999"
    return "[]" if isinstance(value, list) else json.dumps(value)


def _parse_int(digits: str) -> int | float:
    fits_64_bits = len(digits) <= 20 and -(2**63) <= int(digits) < 2**63
    return int(digits) if fits_64_bits else float(digits)


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")
