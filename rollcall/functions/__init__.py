"""Column functions. Each takes column names or SQL expressions, and returns a Column."""

from rollcall.functions.arrays import get_key, mode_last
from rollcall.functions.catalog import register_functions, with_any_types
from rollcall.functions.fingerprint import fingerprint64, fingerprint_bucket
from rollcall.functions.ids import decode_int64, id_bucket, mod_uint128, uuid_bytes
from rollcall.functions.measures import date_or_null, plausible_count

__all__ = [
    "date_or_null",
    "decode_int64",
    "fingerprint64",
    "fingerprint_bucket",
    "get_key",
    "id_bucket",
    "mod_uint128",
    "mode_last",
    "plausible_count",
    "register_functions",
    "uuid_bytes",
    "with_any_types",
]
