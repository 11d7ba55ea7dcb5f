"""Column expressions shared by the corpus operators."""

import json
import string

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, from_json, lit, regexp_extract, translate

URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)"


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Build a nested constant from one JSON literal, keeping query planning cheap at any size."""
    return from_json(lit(json.dumps(value)), data_type)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_host(url: Column | str) -> Column:
    """Extract the lowercased host, or an empty string if there is none.

    The host runs from the first ``://`` up to the next ``/``, ``?`` or ``#``.
    """
    return ascii_lower(coalesce(regexp_extract(url, URL_PARTS_PATTERN, 1), lit("")))


def url_path(url: Column | str) -> Column:
    """Extract the path up to ``?`` or ``#``; empty if the URL is null or has no ``://``."""
    return coalesce(regexp_extract(url, URL_PARTS_PATTERN, 2), lit(""))
