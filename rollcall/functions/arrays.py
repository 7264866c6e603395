"""Functions for array columns."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Nearly all arrays are short or have one distinct value, and take a codegen fast path. The rest
# are sorted and scanned once for the longest run, which is O(n log n).
MODE_LAST = """CASE
    WHEN size({items}) < 3 THEN coalesce(get({items}, 1), get({items}, 0))
    WHEN array_min({items}) <=> array_max({items}) THEN array_min({items})
    ELSE aggregate(
        sort_array(filter(
            transform({items}, (v, i) -> named_struct('value', v, 'position', i)),
            e -> e.value IS NOT NULL)),
        named_struct(
            'best', named_struct('length', 0, 'position', -1, 'value', get({items}, -1)),
            'run', named_struct('length', 0, 'position', -1, 'value', get({items}, -1))),
        (s, e) -> named_struct(
            'best', greatest(s.best, s.run),
            'run', named_struct(
                'length', if(e.value = s.run.value, s.run.length + 1, 1),
                'position', e.position,
                'value', e.value)),
        s -> greatest(s.best, s.run).value)
    END"""

GET_KEY = "get(({entries}).value, int(array_position(({entries}).key, {wanted})) - 1)"


def mode_last(array_col: str) -> Column:
    """Return the most frequent non-null element of an array, or null if there is none.

    Ties are broken in favor of the value that occurs last in the array.
    """
    return expr(MODE_LAST.format(items=array_col))


def count_occurrences(array_col: str, value: str) -> Column:
    """Count the occurrences of ``value`` in an array; 0 if either is null."""
    remaining_size = f"array_size(array_remove({array_col}, {value}))"
    return expr(f"bigint(coalesce(array_size({array_col}) - {remaining_size}, 0))")


def get_key(entries: str, key: str) -> Column:
    """Return the first value for ``key`` in an array of (key, value) structs, or null if absent.

    The array is not converted to a map because it may contain duplicate keys.
    """
    return expr(GET_KEY.format(entries=entries, wanted=key))


def array_median(array_col: str) -> Column:
    """Return the median of a non-empty numeric array that contains no nulls."""
    sorted_array = f"sort_array({array_col})"
    length = f"size({array_col})"
    lower_idx = f"int(({length} - 1) DIV 2)"
    upper_idx = f"int({length} DIV 2)"
    return expr(f"({sorted_array}[{lower_idx}] + {sorted_array}[{upper_idx}]) / 2")
