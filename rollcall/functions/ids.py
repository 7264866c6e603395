"""Functions for decoding ids and assigning them to deterministic buckets."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from rollcall.vocabulary import ID_BUCKETS

ID_BUCKET = "bigint(conv(substr(md5({id}), 1, 8), 16, 10)) % {buckets}"

DECODE_INT64 = "if(length({raw}) = 8, bigint(conv(hex({raw}), 16, -10)), NULL)"

# Both factors are first reduced modulo the divisor to keep their product within 38 decimal digits.
# Base 10 reads the 8-byte halves as unsigned integers, and base -10 as signed.
MOD_128 = """if(length({raw}) = 16, bigint(pmod(
    pmod(conv(hex(substr({raw}, 1, 8)), 16, {base})::DECIMAL(20), abs({divisor}::DECIMAL(19)))
        * pmod(18446744073709551616BD, abs({divisor}::DECIMAL(19)))
        + conv(hex(substr({raw}, 9, 8)), 16, {base})::DECIMAL(20),
    abs({divisor}::DECIMAL(19)))), NULL)"""


def id_bucket(identifier: str, buckets: int = ID_BUCKETS) -> Column:
    """Return the first 32 bits of the id's MD5 modulo ``buckets``. Portable across SQL engines."""
    return expr(ID_BUCKET.format(id=identifier, buckets=int(buckets)))


def uuid_bytes(uuid_col: str) -> Column:
    """Parse a UUID (32 hex digits, ignoring hyphens) into 16 bytes; null if malformed."""
    hex_digits = f"replace({uuid_col}, '-', '')"
    return expr(
        f"if(octet_length({hex_digits}) = 32, try_to_binary({hex_digits}, 'hex'), NULL)"
    )


def decode_int64(binary_col: str) -> Column:
    """Decode 8 big-endian bytes as a signed integer; null for any other length."""
    return expr(DECODE_INT64.format(raw=binary_col))


def mod_uint128(binary_col: str, divisor: int, signed_halves: bool = False) -> Column:
    """Return a 16-byte big-endian integer modulo ``abs(divisor)``; null for any other length.

    The result is non-negative and exact for every 64-bit divisor. With ``signed_halves``, both
    8-byte halves are read as signed integers, matching the bucket assignment in historical data.
    """
    if not 0 < abs(divisor) <= 2**63:
        raise ValueError(
            f"the divisor must be a non-zero 64-bit integer, not {divisor}"
        )
    return expr(
        MOD_128.format(
            raw=binary_col, divisor=abs(divisor), base=-10 if signed_halves else 10
        )
    )
