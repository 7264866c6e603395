"""Country and product dimensions, as defined for the top-line metrics."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr

from rollcall.functions.names import is_in_sql, sql_text
from rollcall.vocabulary import DEFAULT_VOCABULARY, Vocabulary


def is_tier1_code(country: str, vocabulary: Vocabulary = DEFAULT_VOCABULARY) -> Column:
    """Return whether a two-letter country code is in tier 1; never null."""
    return expr(is_in_sql(country, vocabulary.tier1_countries.values()))


def is_tier1_name(country: str, vocabulary: Vocabulary = DEFAULT_VOCABULARY) -> Column:
    """Return whether a full country name is in tier 1; never null."""
    return expr(is_in_sql(country, vocabulary.tier1_countries))


def tier1_code_or_other(
    country: str, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> str:
    """Return SQL that maps tier-1 country names to codes, and other values or null to 'Other'."""
    return f"coalesce({_map_lookup_sql(country, vocabulary.tier1_countries)}, 'Other')"


def mobile_product(
    app_name: str = "app_name",
    os: str = "os",
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> Column:
    """Map an app name and operating system to a product; null if there is no match."""
    product = f"replace({_map_lookup_sql(app_name, vocabulary.mobile_products)}, '{{os}}', {os})"
    return expr(f"if({is_in_sql(os, vocabulary.mobile_systems)}, {product}, NULL)")


def _map_lookup_sql(key_expr: str, mapping: Mapping[str, str]) -> str:
    pairs = ", ".join(sql_text(text) for pair in mapping.items() for text in pair)
    return f"try_element_at(map({pairs}), {key_expr})" if pairs else "string(NULL)"
