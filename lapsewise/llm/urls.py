"""Column expressions for parsing URLs."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from lapsewise.llm.frames import null_to_empty

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def url_host(url: Column | str) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, and lowercase A-Z.

    Returns an empty string if the URL is null or has no ``://``.
    """
    host = F.regexp_extract(null_to_empty(url), _HOST_AND_PATH, 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column | str) -> Column:
    """Extract the path, up to ``?`` or ``#``; empty if the URL is null or has no ``://``."""
    return F.regexp_extract(null_to_empty(url), _HOST_AND_PATH, 2)
