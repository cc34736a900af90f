"""Text standardisation and hashing. Trimming removes ASCII spaces only; nulls are preserved."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    initcap,
    lit,
    lower,
    regexp_replace,
    rlike,
    sha2,
    substr,
    substring,
    trim,
    unhex,
    upper,
    when,
)

# Basic email check: one @, a dotted domain and no whitespace. Anchored with \z because $
# would also accept a trailing newline.
EMAIL_PATTERN = r"^[^@\s]+@[^@\s]+\.[^@\s]+\z"
# The prefix byte of a packed digest marks the payload as either decoded hex or plain text.
_HEX, _PLAIN = b"h", b"p"


def upper_case(text: Column | str) -> Column:
    return upper(trim(text))


def lower_case(text: Column | str) -> Column:
    return lower(trim(text))


def title_case(text: Column | str) -> Column:
    """Trim, then uppercase the first letter of each space-delimited word and lowercase the rest."""
    return initcap(trim(text))


def digits_only(text: Column | str) -> Column:
    return regexp_replace(text, "[^0-9]+", "")


def is_email(text: Column | str) -> Column:
    return rlike(text, lit(EMAIL_PATTERN))


def sha256_hex(value: Column, salt: str = "") -> Column:
    """Return the lowercase hex SHA-256 of the value cast to string and prefixed with ``salt``."""
    text = value.cast("string")
    return sha2(concat(lit(salt), text) if salt else text, 256)


def surrogate_key(*columns: str) -> Column:
    """Build a deterministic surrogate key by hashing the columns concatenated with ``|``."""
    key_parts = [coalesce(col(column).cast("string"), lit("")) for column in columns]
    return sha256_hex(concat_ws("|", *key_parts))


def pack_digest(column: str) -> Column:
    """Pack lowercase hex into binary to halve its size, as shuffle compression does not shrink it.

    Other strings are stored in full.
    """
    text, decoded = col(column), unhex(column)
    packed = when(lower(F.hex(decoded)) == text, concat(lit(_HEX), decoded))
    return packed.otherwise(concat(lit(_PLAIN), text.cast("binary")))


def unpack_digest(column: str) -> Column:
    """Restore the original string from the output of ``pack_digest``."""
    prefix = substring(column, 1, 1)
    payload = substr(column, lit(2))
    return when(prefix == lit(_HEX), lower(F.hex(payload))).otherwise(
        payload.cast("string")
    )
