"""Column expressions that extract text and metadata from a web page's HTML and URL."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
)

# Predominant language for each country-code top-level domain.
SUFFIX_LANGUAGES = {
    "ar": "es",
    "at": "de",
    "au": "en",
    "br": "pt",
    "cl": "es",
    "cn": "zh",
    "de": "de",
    "es": "es",
    "fr": "fr",
    "ie": "en",
    "it": "it",
    "jp": "ja",
    "mx": "es",
    "nl": "nl",
    "nz": "en",
    "pl": "pl",
    "pt": "pt",
    "ru": "ru",
    "se": "sv",
    "uk": "en",
    "us": "en",
}

_LANGUAGE_CODE_PATTERN = r"""\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])"""
_NON_CONTENT_PATTERN = (
    r"(?is)<(script|style|nav)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*>|&#?\w+;"
)


def _extract_first_match(text: Column, pattern: str) -> Column:
    return nullif(lower(regexp_extract(text, pattern, 1)), lit(""))


def extract_visible_text(html: Column) -> Column:
    """Strip tags, entities, comments, scripts, styles and navigation menus from HTML."""
    return regexp_replace(html, _NON_CONTENT_PATTERN, " ")


def declared_language(html: Column) -> Column:
    """Return the language code (without region) from the root element, else a Content-Language tag, else null."""
    root_pattern = rf"(?i)<html\b[^<>]*?\s(?:xml:)?lang{_LANGUAGE_CODE_PATTERN}"
    meta_pattern = rf"(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent{_LANGUAGE_CODE_PATTERN}"
    return coalesce(
        _extract_first_match(html, root_pattern),
        _extract_first_match(html, meta_pattern),
    )


def extract_host(url: Column) -> Column:
    """Return the lowercase host of a URL, or null. A bare name, such as a source name, is treated as a host."""
    return _extract_first_match(
        url, r"^\s*(?:[\w+.-]*:?//)?(?:[^/?#@]*@)?([^/?#:\s]*[^/?#:\s.])"
    )


def extract_domain(host: Column) -> Column:
    """The name that a host's owner registered, such as example.org or example.co.uk; null for a bare name."""
    return _extract_first_match(
        host,
        r"(?:^|\.)([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.\d][^.]*))$",
    )


def extract_suffix(host: Column) -> Column:
    """Return the top-level domain, or null for a bare name or an IP address."""
    return _extract_first_match(host, r"\.([^.\d][^.]*)$")
