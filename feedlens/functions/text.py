"""String functions: tag stripping, keys, word counts and model text normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every HTML/XML tag: a `<`, at least one character that is not `>`, then `>`.
TAG_PATTERN = r"<[^>]+>"

# Runs of space, tab, newline, vertical tab, form feed or carriage return (Java's default \s;
# U+00A0 is not included).
ASCII_SPACE_RUN = r"\s+"

# Unicode white space as Python's str.isspace sees it: the Unicode White_Space property plus
# the four information separators U+001C to U+001F.
UNICODE_SPACE = r"\s\x{1c}-\x{1f}"

# Tokens of the lexicon scorer: letters with an optional apostrophe part, on lower-cased text.
LEXICON_TOKEN = r"[a-z]+(?:'[a-z]+)?"


def strip_tags(html: Column) -> Column:
    """Delete every tag; entities, script text and white space stay, NULL stays NULL."""
    return F.regexp_replace(html, TAG_PATTERN, "")


def md5_hex(text: Column) -> Column:
    """Lower-case hex MD5 of the text's UTF-8 bytes; NULL for NULL."""
    return F.md5(text)


def utc_text(ts: Column) -> Column:
    """A timestamp as UTC text ``yyyy-MM-dd HH:mm:ss.SSSSSS`` (the session runs in UTC)."""
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss.SSSSSS")


def event_key(link: Column, published_at: Column) -> Column:
    """Surrogate key of an article event: MD5 of ``link-<UTC publish time>``, NULL link as empty."""
    return F.md5(F.concat(F.coalesce(link, F.lit("")), F.lit("-"), utc_text(published_at)))


def whitespace_word_count(text: Column) -> Column:
    """Runs of ASCII white space plus one; an empty string gives 1 and NULL gives 0."""
    return F.coalesce(F.regexp_count(text, F.lit(ASCII_SPACE_RUN)) + F.lit(1), F.lit(0)).cast("int")


def split_word_count(text: Column) -> Column:
    """Pieces after splitting on the space character, empty pieces included; NULL for NULL."""
    return F.array_size(F.split(text, " ", -1)).cast("int")


def engagement_score(title_words: Column, summary_words: Column) -> Column:
    """(title words + summary words) / 100 as decimal(16,6); NULL if either count is NULL."""
    return ((title_words + summary_words).cast("decimal(16,6)") / F.lit(100)).cast("decimal(16,6)")


def model_text(title: Column, summary: Column) -> Column:
    """Title, one space, summary, with NULL parts empty."""
    return F.concat(F.coalesce(title, F.lit("")), F.lit(" "), F.coalesce(summary, F.lit("")))


def normalize_text(text: Column) -> Column:
    """Normalise text for the classifier.

    Lower-case; delete each ``http`` or ``www`` with the non-white-space run after it (also
    inside words); delete every character but a-z and white space; collapse white-space runs
    (Unicode, U+00A0 included) to one space; trim the ends.
    """
    lowered = F.lower(text)
    no_urls = F.regexp_replace(lowered, rf"(?U)(?:http|www)[^{UNICODE_SPACE}]+", "")
    letters = F.regexp_replace(no_urls, rf"(?U)[^a-z{UNICODE_SPACE}]", "")
    collapsed = F.regexp_replace(letters, rf"(?U)[{UNICODE_SPACE}]+", " ")
    return F.trim(collapsed)


def url_host(link: Column) -> Column:
    """Lower-cased host of a URL, NULL when it has none; the rest of the URL need not be valid."""
    host = F.regexp_extract(link, r"^\s*[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)", 1)
    return F.lower(F.when(host != "", host))


def strict_json(text: Column) -> Column:
    """A JSON text as Variant; NULL when it is not JSON or something follows the value.

    Variant parsing stops after the first value. As the first element of an array whose last is a
    mark, the text must end where its value does for the mark to be second.
    """
    marked = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"\\u001eend"]')))
    whole = F.try_variant_get(marked, "$[1]", "string") == "\x1eend"
    return F.when(whole, F.try_variant_get(marked, "$[0]", "variant"))
