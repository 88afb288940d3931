"""Text expressions: line splitting, space tokenization and byte decoding.

Tokenization follows ``String.split(" ")`` of the JVM: the separator is
exactly one U+0020; leading and interior empty tokens are kept, trailing empty
tokens are dropped, an empty string gives one empty token and a string of only
spaces gives none. Tabs, no-break spaces, punctuation and case stay inside
tokens, and tokens compare byte for byte.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def empty_strings() -> Column:
    """An empty ``ARRAY<STRING>`` literal."""
    return F.array().cast("array<string>")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_tokens(text: Column | str) -> Column:
    """Tokens of one line, cut at every single space (see module docstring).

    ``rtrim`` removes only U+0020, so dropping trailing spaces before the split
    is exactly dropping trailing empty tokens. NULL gives NULL.
    """
    s = _col(text)
    trimmed = F.rtrim(s)
    return F.when((s != F.lit("")) & (trimmed == F.lit("")), empty_strings()).otherwise(
        F.split(trimmed, " ", -1)
    )


def normalize_breaks(text: Column | str, to: str = "\n") -> Column:
    """Replace each CRLF, then each lone CR, then each lone LF with ``to``.

    Literal replacements (no regular expression), so a CRLF counts as one break.
    """
    s = F.replace(_col(text), F.lit("\r\n"), F.lit("\n"))
    s = F.replace(s, F.lit("\r"), F.lit("\n"))
    if to != "\n":
        s = F.replace(s, F.lit("\n"), F.lit(to))
    return s


def split_lines(content: Column | str) -> Column:
    """Lines of a text, cut at LF, CRLF or CR.

    A break at the very end starts no further line (``'a\\n'`` is one line,
    ``'a\\n\\n'`` is ``'a'`` and ``''``). NULL or empty text gives no lines.
    """
    c = _col(content)
    unified = normalize_breaks(c)
    without_final_break = F.when(
        F.endswith(unified, F.lit("\n")), F.left(unified, F.length(unified) - 1)
    ).otherwise(unified)
    return F.when(c.isNull() | (c == F.lit("")), empty_strings()).otherwise(
        F.split(without_final_break, "\n", -1)
    )


def decode_utf8(body: Column | str) -> Column:
    """Bytes decoded as UTF-8; each maximal invalid byte sequence becomes one
    U+FFFD (Unicode's maximal-subpart rule). NUL is kept. NULL gives NULL."""
    return F.make_valid_utf8(_col(body).cast("string"))


def is_valid_utf8(body: Column | str) -> Column:
    """True when the bytes are well-formed UTF-8 (overlong forms, surrogates,
    truncated sequences and stray continuation bytes are not)."""
    return F.is_valid_utf8(_col(body).cast("string"))


def decode_body(body: Column | str) -> Column:
    """An event body as one line of text: UTF-8 decoded, then each CRLF, lone
    CR or lone LF replaced by one space. No trimming or case change."""
    return normalize_breaks(decode_utf8(body), to=" ")


def body_tokens(body: Column | str) -> Column:
    """Space tokens of a decoded event body; a NULL body gives an empty array."""
    return F.coalesce(split_tokens(decode_body(body)), empty_strings())


def file_tokens(content: Column | str) -> Column:
    """All tokens of a text, line by line, in order (an array)."""
    return F.flatten(F.transform(split_lines(content), split_tokens))
