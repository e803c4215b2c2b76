"""Column expressions over object-store paths and file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Providers recognised in a storage path, by the scheme that names them.
PROVIDER_PATTERN = r"(s3|gs)://"
S3_PREFIX = "s3://"

# Values of ``uri_error`` when a path cannot be split into bucket and key.
NULL_URI = "null_uri"
BAD_SCHEME = "bad_scheme"
NO_KEY = "no_key"


def cloud_provider(path: Column) -> Column:
    """'s3' or 'gs', whichever scheme occurs first anywhere in the path.

    The match is case-sensitive and unanchored, so 'logs://x' names gs and an
    https URL that embeds 's3://' names s3. NULL when neither occurs.
    """
    return F.nullif(F.regexp_extract(path, PROVIDER_PATTERN, 1), F.lit(""))


def split_s3_uri(path: Column) -> Column:
    """Struct of bucket, key and uri_error for an 's3://bucket/key' path.

    Only the leading prefix is removed; the path splits at the first '/' after
    it, so a later 's3://' stays in the key. Nothing is decoded or trimmed.
    """
    prefixed = path.startswith(S3_PREFIX)
    rest = F.substr(path, F.lit(len(S3_PREFIX) + 1))
    slash = F.instr(rest, "/")
    splits = F.coalesce(prefixed, F.lit(False)) & (slash > 0)
    bucket = F.when(splits, F.substring_index(rest, "/", 1))
    key = F.when(splits, F.substr(rest, slash + 1))
    error = (
        F.when(path.isNull(), F.lit(NULL_URI))
        .when(~prefixed, F.lit(BAD_SCHEME))
        .when(slash == 0, F.lit(NO_KEY))
    )
    return F.struct(bucket.alias("bucket"), key.alias("key"), error.alias("uri_error"))


def bucket_of(path: Column) -> Column:
    """Bucket of an 's3://' or 'gs://' path: the text between the prefix and the
    next '/'; NULL for other paths and for paths with no '/' after the prefix."""
    return F.when(
        path.rlike(r"^(s3|gs)://[^/]*/"), F.regexp_extract(path, r"^(?:s3|gs)://([^/]*)/", 1)
    )
