"""Words of HTML text, for searching."""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Iterator
from html.entities import html5

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

_TAG = regex.compile("<[^>]*>")
_REFERENCE = regex.compile("&(?:#([0-9]+)|#[xX]([0-9a-fA-F]+)|([a-zA-Z0-9]+));")
_WORD = regex.compile(r"[\p{L}\p{M}\p{Nd}]+")
_INDEX = pa.schema([("word", pa.string()), ("table", pa.string()), ("id", pa.int64()), ("in_title", pa.int64()), ("in_content", pa.int64())])
# Pages whose words a worker holds at once.
PAGES_AT_ONCE = 64


def _character(reference: regex.Match) -> str:
    """What a character reference stands for, by the rules of HTML; an unknown name stays as it is."""
    decimal, hexadecimal, name = reference.groups()
    if name:
        return html5.get(f"{name};", reference[0])
    digits = (decimal or hexadecimal).lstrip("0")
    number = int(digits or "0", 10 if decimal else 16) if len(digits) < 8 else 0
    if number == 0 or number > 0x10FFFF or 0xD800 <= number < 0xE000:
        return "�"
    if 0x80 <= number < 0xA0:  # read as Windows-1252, where that has a character
        return bytes([number]).decode("cp1252", "ignore") or chr(number)
    return chr(number)


def words_of(text: str | None) -> list[str]:
    """Runs of letters, combining marks and decimal digits outside tags, in lower case and composed form."""
    # No tag ends after the last '>', so a search for one there would be in vain for every '<'.
    marked, end, rest = (text or "").rpartition(">")
    plain = _REFERENCE.sub(_character, _TAG.sub(" ", marked + end) + rest)
    return [unicodedata.normalize("NFC", word.lower()) for word in _WORD.findall(plain)]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, PAGES_AT_ONCE):
            rows = []
            for page in batch.slice(start, PAGES_AT_ONCE).to_pylist():
                a, b = Counter(words_of(page["title"])), Counter(words_of(page["content"]))
                rows += [(word, page["table"], page["id"], a[word], b[word]) for word in a | b]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _INDEX, strict=True)], schema=_INDEX)


def word_counts(pages: DataFrame) -> DataFrame:
    """Each distinct word of the pages ``(table, id, title, content)`` with how often title and content hold it:
    ``(word, table, id, in_title, in_content)``. NULL has no words. Few pages are in memory at a time."""
    return pages.select("table", "id", "title", "content").mapInArrow(
        _count_words, "word string, table string, id long, in_title long, in_content long")
