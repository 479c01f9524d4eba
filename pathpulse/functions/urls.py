"""Addresses as visitors' browsers send them."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# What decoders put in place of bytes that are not UTF-8.
REPLACEMENT = "�"


def _replacements(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(REPLACEMENT), F.lit("")))


def canonical_page(url: Column) -> Column:
    """The page behind an address: no query or fragment, escapes decoded once, no trailing slashes.

    Escapes stay as they are when one of them is malformed or their bytes are
    not UTF-8.  A plus sign stays a plus sign; the bare site is ``/``.
    """
    address = F.regexp_extract(url, r"^[^?#]*", 0)
    # The decoder reads forms, where a plus sign means a space.
    decoded = F.try_url_decode(F.replace(address, F.lit("+"), F.lit("%2B")))
    genuine = _replacements(address) + F.regexp_count(address, F.lit("(?i)%EF%BF%BD"))
    valid = ~address.rlike("%(?![0-9A-Fa-f]{2})") & (_replacements(decoded) == genuine)
    page = F.rtrim(F.when(valid, decoded).otherwise(address), F.lit("/"))
    return F.when(page == "", F.lit("/")).otherwise(page)
