"""Column expressions over object keys of the intake bucket.

A key looks like ``<root>/<zone>/<source_id>/<file_name>``; the root may itself
hold several folders. Every helper returns a ``Column`` so that Catalyst keeps
the work inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakegate.functions.common import ColumnLike, as_col

# Folder markers inside a key that name the intake zones.
DELIVERED_MARKER = "/ArrivalHub/Delivered/"
PENDING_SELECTION_MARKER = "/ArrivalHub/PendingSelection/"
PLACEHOLDER_MARKER = "PlaceHolder"
JSON_SUFFIX = ".json"


def key_parts(key: ColumnLike) -> Column:
    """Split a key on '/', keeping a trailing empty part for folder keys."""
    return F.split(as_col(key), "/", -1)


def segment_count(key: ColumnLike) -> Column:
    return F.size(key_parts(key))


def file_name(key: ColumnLike) -> Column:
    """Last '/' part of the key."""
    return F.element_at(key_parts(key), -1)


def source_id(key: ColumnLike) -> Column:
    """Second-last '/' part: the source folder (an extra folder level becomes the source)."""
    return F.try_element_at(key_parts(key), F.lit(-2))


def zone(key: ColumnLike) -> Column:
    """Third-last '/' part: the intake zone."""
    return F.try_element_at(key_parts(key), F.lit(-3))


def key_root(key: ColumnLike) -> Column:
    """All parts before the last three, joined by '/'; '' when there are none."""
    parts = key_parts(key)
    return F.array_join(F.slice(parts, F.lit(1), F.greatest(F.size(parts) - 3, F.lit(0))), "/")


def depth_ok(key: ColumnLike, min_segments: int = 4) -> Column:
    """True when the key has at least root, zone, source and name."""
    return segment_count(key) >= min_segments


def is_folder(key: ColumnLike) -> Column:
    return as_col(key).endswith("/")


def has_json_extension(key: ColumnLike, suffix: str = JSON_SUFFIX) -> Column:
    """Case-sensitive extension test ('a.JSON' and 'a.json.gz' fail)."""
    return as_col(key).endswith(suffix)


def in_delivered_scope(key: ColumnLike, marker: str = DELIVERED_MARKER) -> Column:
    return as_col(key).contains(marker)


def is_placeholder(key: ColumnLike, marker: str = PLACEHOLDER_MARKER) -> Column:
    return as_col(key).contains(marker)


def decode_key(key: ColumnLike) -> Column:
    """URL-decode a key as UTF-8: '+' is a space, valid %XX escapes become bytes.

    A '%' that does not start a valid two-digit hex escape is kept as it is, so
    '100%.json' survives. Lone '%' signs are escaped first, which makes the
    decoder accept the whole key.
    """
    k = as_col(key)
    escaped = F.regexp_replace(k, "%(?![0-9A-Fa-f]{2})", "%25")
    return F.coalesce(F.try_url_decode(escaped), k)


def object_uri(bucket: ColumnLike, key: ColumnLike, scheme: str = "s3") -> Column:
    """URI of an object: '<scheme>://<bucket>/<key>'."""
    return F.concat(F.lit(f"{scheme}://"), as_col(bucket), F.lit("/"), as_col(key))


def format_iso_millis(ts: ColumnLike) -> Column:
    """Render a timestamp as 'yyyy-MM-ddTHH:mm:ss.SSSZ', truncated to milliseconds."""
    return F.date_format(as_col(ts), "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")


def decode_file_path(path: ColumnLike) -> Column:
    """Decode a file URI as Spark reports it in ``_metadata.file_path``.

    Such paths escape spaces and '%' (``%20``, ``%25``) but keep '+' as it is,
    so '+' must not turn into a space here, unlike in notification keys.
    """
    p = as_col(path)
    return F.coalesce(F.try_url_decode(F.replace(p, F.lit("+"), F.lit("%2B"))), p)
