"""Column expressions for parsing URLs into host, path, registered domain and public suffix."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_extract,
    regexp_replace,
    translate,
    when,
)

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_IP_ADDRESS = r"^(\d+(\.\d+){3}|\[.*\])$"
# A public suffix is either the TLD alone or one of these generic second-level labels plus a country-code TLD.
_SUFFIX = r"(?:(?:ac|co|com|edu|go|gob|gouv|gov|mil|ne|net|or|org)\.[a-z]{2}|[^.]*)"


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, group)


def url_host(url: Column) -> Column:
    """Extract the text after the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A-Z. Empty if absent."""
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def url_path(url: Column) -> Column:
    """Extract the path, excluding the query and fragment. Empty for a null URL or one without ``://``."""
    return _extract_url_part(url, 2)


def host_name(url: Column) -> Column:
    """Extract the hostname, stripping any user info, port and trailing dot."""
    return regexp_replace(url_host(url), r"^.*@|\.?(:\d*)?$", "")


def public_suffix(host: Column) -> Column:
    """``com`` for ``www.example.com`` and ``co.uk`` for ``example.co.uk``. IP addresses share the empty suffix."""
    return when(host.rlike(_IP_ADDRESS), "").otherwise(
        regexp_extract(host, rf"(?:^|\.)({_SUFFIX})$", 1)
    )


def registered_domain(host: Column) -> Column:
    """Extract the public suffix plus the preceding label. IP addresses and single labels are returned unchanged."""
    domain = regexp_extract(host, rf"(?:^|\.)([^.]+\.{_SUFFIX})$", 1)
    return when(host.rlike(_IP_ADDRESS) | (domain == ""), host).otherwise(domain)


def extract_doc_id(url: Column) -> Column:
    """Parse the article's ``doc_id`` from the trailing number of a path such as ``/en/42.html``. Null if absent."""
    return regexp_extract(url_path(url), r"/(\d+)(?:\.html?|/)?$", 1).try_cast("long")
