"""Parse an HTML page into an outline of its headings, tables, rows and cells in document order.

Spark's built-in functions cannot parse nested markup, so this step runs in Python. Result pages
share a few templates, so Arrow splits each block of pages into fragments (a tag and its trailing text)
and deduplicates them. Python only processes the distinct fragments and distinct tag sequences.

Parsing is lenient: names are case-insensitive, comments and scripts contain no elements, an end tag
closes everything opened since its start tag, and unclosed elements are closed at the end of the page.
"""

import re
from collections import Counter
from collections.abc import Iterator
from functools import cache
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from ballotmill.functions.batches import split_into_blocks

# Size limit for the cache a task keeps between blocks, and the approximate overhead per entry.
_MEMO_BYTES = 1 << 24
_BYTES_PER_CACHED_PIECE = 250
_BYTES_PER_CACHED_LAYOUT = 8000

_CELL_RANGE = {"first_cell": pa.int32(), "end_cell": pa.int32()}
_ROW_RANGE = {"first_row": pa.int32(), "end_row": pa.int32()}
_TABLES = pa.list_(
    pa.struct({"id": pa.string(), "classes": pa.string(), **_ROW_RANGE, **_CELL_RANGE})
)
_ROWS = pa.list_(pa.struct({"table_no": pa.int32(), **_CELL_RANGE}))
_SPANS = pa.list_(pa.struct({"first_piece": pa.int32(), "end_piece": pa.int32()}))
_TEXTS = pa.list_(pa.string())
_RANGES = pa.list_(pa.struct({"start": pa.int64(), "length": pa.int64()}))
_NESTED = pa.struct({"text": pa.binary(), "cells": _RANGES, "headings": _RANGES})
_STRUCTURE = {"tables": _TABLES, "rows": _ROWS, "cell_classes": _TEXTS}
_LAYOUT = pa.struct({**_STRUCTURE, "cells": _SPANS, "headings": _SPANS})
_OUTLINE = pa.struct(
    {
        **_STRUCTURE,
        "cells": _TEXTS,
        "headings": _TEXTS,
        "nested": _NESTED,
        "error": pa.string(),
    }
)

_TAG_BODY = r"""[a-zA-Z/!?][^>=]*+(?:=\s*+(?:"[^"]*+"|'[^']*+')?+[^>=]*+)*+"""
_PIECE = re.compile(rf"({_TAG_BODY})(?:>|\Z)")
_TAG_NAME = re.compile(r"(/?)([a-zA-Z][^\s/]*)")
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")

# Markup in which "<" does not start a tag, and a cheap prefilter for pages that may contain it.
_OPAQUE_MARKUP = re.compile(
    rf"""<(?:
        !--.*?(?:-->|\Z)                                          # a comment
      | (script|style)[\s>].*?(?:</\1\s*>|\Z)                     # an element of raw text
      | (?!(?:[^<>"']++|(?<==)"[^"<]*+"|(?<==)'[^'<]*+')*+>)      # not an ordinary tag,
        ({_TAG_BODY})                                             # but one that may hold a bracket
    )""",
    re.DOTALL | re.IGNORECASE | re.ASCII | re.VERBOSE,
)
_OPAQUE_MARKUP_PREFILTER = (
    r"""(?i)<!--|<script|<style|<[^>]*<|=\s*"[^"]*[<>]|=\s*'[^']*[<>]"""
)

# Elements that have no content and need no end tag.
_VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)


class _Tag(NamedTuple):
    name: str = ""
    opens: bool = False
    closes: bool = False
    id: str | None = None
    classes: str = " "


class _TemplateCache:
    """Cache of parsed fragments and layouts, reused across blocks. ``n_bytes`` tracks its approximate size."""

    def __init__(self, heading_tag: str):
        self.n_bytes = 0
        self._heading_tag = heading_tag
        self._read_tag = cache(_read_tag)
        self._codes: dict[_Tag, int] = {}
        self._pieces: dict[str, tuple[int, str]] = {}
        self._layouts: dict[bytes, pa.StructArray] = {}

    def code_and_text(self, piece: str) -> tuple[int, str]:
        """Return a fragment's integer tag code and its text."""
        if piece not in self._pieces:
            markup, text = _split_piece(piece)
            self._pieces[piece] = (
                self._codes.setdefault(self._read_tag(markup), len(self._codes)),
                text,
            )
            self.n_bytes += 3 * len(piece) + _BYTES_PER_CACHED_PIECE
        return self._pieces[piece]

    def layouts(self, tag_sequences: list[np.ndarray]) -> pa.StructArray:
        """Return each page's layout from its sequence of tag codes. Each distinct sequence is parsed only once."""
        encoded = pa.array(
            [sequence.tobytes() for sequence in tag_sequences]
        ).dictionary_encode()
        templates = encoded.dictionary.to_pylist()
        tags = list(self._codes)
        for template in templates:
            if template not in self._layouts:
                layout = _match_tags(
                    [tags[code] for code in np.frombuffer(template, np.int32)],
                    self._heading_tag,
                )
                self._layouts[template] = pa.array([layout], _LAYOUT)
                self.n_bytes += (
                    len(template)
                    + self._layouts[template].get_total_buffer_size()
                    + _BYTES_PER_CACHED_LAYOUT
                )
        return pa.concat_arrays(
            [self._layouts[template] for template in templates]
        ).take(encoded.indices)


def parse_page_outline(html: Column, heading_tag: str = "h3") -> Column:
    """Parse HTML into a struct of ``tables``, ``rows``, ``cell_classes``, ``cells``, ``headings``, ``nested`` and ``error``.

    Cells are ``td`` elements. Tables and rows store the index ranges of their rows and cells, and class names are
    space-padded. A cell or heading that contains another is null; ``nested`` then stores the page text once, with
    byte ranges for ``markup.get_element_text``. This keeps the outline linear in page size at any nesting depth.

    Null input returns null. A page that fails to parse has no elements and an ``error``; other pages are unaffected.
    Parsing uses many times the memory of the HTML, so it runs in small blocks regardless of the batch size.
    """

    def parse_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        templates = _TemplateCache(heading_tag)
        for pages in split_into_blocks(batches):
            if templates.n_bytes > _MEMO_BYTES:
                templates = _TemplateCache(heading_tag)
            yield _isolated_outlines(pages, templates)

    # Marked nondeterministic only to stop Catalyst from inlining the UDF into filters, which would parse pages twice.
    return F.arrow_udf(parse_batches, from_arrow_type(_OUTLINE)).asNondeterministic()(
        html
    )


def _isolated_outlines(pages: pa.Array, templates: _TemplateCache) -> pa.Array:
    """Parse a block of pages, bisecting it on any error to isolate the failing pages."""
    try:
        return _parse_outlines(pages.cast(pa.string()), templates)
    except Exception as error:
        error_outline = {name: [] for name in _LAYOUT.names} | {
            "error": type(error).__name__
        }
    if len(pages) <= 1:
        return pa.array([error_outline] * len(pages), _OUTLINE)
    halves = pages[: len(pages) // 2], pages[len(pages) // 2 :]
    return pa.concat_arrays([_isolated_outlines(half, templates) for half in halves])


def _parse_outlines(pages: pa.Array, templates: _TemplateCache) -> pa.Array:
    # Each fragment is a tag and its trailing text. Prepend a dummy tag so the leading text has one too.
    fragments = pc.split_pattern(
        pc.binary_join_element_wise("!>", _sanitize_markup(pages.fill_null("")), ""),
        "<",
    )
    page_starts = fragments.offsets.to_numpy()[:-1]
    encoded = fragments.values.dictionary_encode()
    codes, texts = zip(*map(templates.code_and_text, encoded.dictionary.to_pylist()))

    tag_sequences = np.split(
        np.array(codes, np.int32)[encoded.indices.to_numpy()], page_starts[1:]
    )
    *structure, cells, headings = templates.layouts(tag_sequences).flatten()

    fragment_texts = pa.DictionaryArray.from_arrays(encoded.indices, pa.array(texts))
    leaf_texts = [
        _innermost_texts(spans, page_starts, fragment_texts)
        for spans in (cells, headings)
    ]
    nested_page_indices = np.union1d(
        *(arr.value_parent_indices().filter(arr.values.is_null()) for arr in leaf_texts)
    )
    texts_by_page = pa.ListArray.from_arrays(fragments.offsets, fragment_texts)
    nested = _nested_texts(
        *(
            column.take(nested_page_indices)
            for column in (texts_by_page, cells, headings)
        )
    )
    nested_positions = pc.index_in(np.arange(len(pages)), pa.array(nested_page_indices))
    fields = [
        *structure,
        *leaf_texts,
        nested.take(nested_positions),
        pa.nulls(len(pages), pa.string()),
    ]
    return pa.StructArray.from_arrays(fields, type=_OUTLINE, mask=pages.is_null())


def _global_span_bounds(
    spans: pa.ListArray, page_starts: np.ndarray
) -> list[np.ndarray]:
    """Convert page-relative span bounds to indices into the flattened fragments of all pages."""
    return [
        bound.to_numpy() + page_starts[spans.value_parent_indices()]
        for bound in spans.values.flatten()
    ]


def _innermost_texts(
    spans: pa.ListArray, page_starts: np.ndarray, fragment_texts: pa.DictionaryArray
) -> pa.ListArray:
    """Return the concatenated, stripped text of each span per page, or null for a span that contains another."""
    starts, ends = _global_span_bounds(spans, page_starts)
    has_nested = np.append(starts[1:], ends[-1:]) < ends
    n_fragments = np.where(has_nested, 0, ends - starts)
    offsets = np.append(0, np.cumsum(n_fragments))
    flat_texts = fragment_texts.take(
        np.repeat(starts - offsets[:-1], n_fragments) + np.arange(offsets[-1])
    )
    texts_by_span = pa.ListArray.from_arrays(
        offsets, flat_texts.dictionary_decode(), mask=pa.array(has_nested)
    )
    return pa.ListArray.from_arrays(
        spans.offsets, pc.utf8_trim_whitespace(pc.binary_join(texts_by_span, ""))
    )


def _nested_texts(
    texts_by_page: pa.ListArray, *span_arrays: pa.ListArray
) -> pa.StructArray:
    """Return each page's full text and the byte range of each span, excluding surrounding whitespace."""
    texts = texts_by_page.values.dictionary_decode()
    page_starts = texts_by_page.offsets.to_numpy()
    variants = texts, pc.utf8_ltrim_whitespace(texts), pc.utf8_rtrim_whitespace(texts)
    lengths, ltrim_lengths, rtrim_lengths = (
        pc.binary_length(variant).to_numpy() for variant in variants
    )
    offsets = np.append(0, np.cumsum(lengths))

    # For each fragment boundary, find where the next non-whitespace character starts and the previous one ends.
    text_starts = np.append(
        np.where(ltrim_lengths > 0, offsets[1:] - ltrim_lengths, offsets[-1]),
        offsets[-1],
    )
    next_text_start = np.minimum.accumulate(text_starts[::-1])[::-1]
    prev_text_end = np.maximum.accumulate(
        np.append(0, np.where(rtrim_lengths > 0, offsets[:-1] + rtrim_lengths, 0))
    )

    def to_byte_ranges(spans: pa.ListArray) -> pa.ListArray:
        starts, ends = _global_span_bounds(spans, page_starts)
        byte_starts = (
            next_text_start[starts] - offsets[page_starts[spans.value_parent_indices()]]
        )
        fields = [
            byte_starts,
            (prev_text_end[ends] - next_text_start[starts]).clip(min=0),
        ]
        return pa.ListArray.from_arrays(
            spans.offsets, pa.StructArray.from_arrays(fields, type=_RANGES.value_type)
        )

    text = pc.binary_join(
        pa.ListArray.from_arrays(texts_by_page.offsets, texts), ""
    ).cast(pa.binary())
    return pa.StructArray.from_arrays(
        [text, *map(to_byte_ranges, span_arrays)], type=_NESTED
    )


def _sanitize_markup(pages: pa.Array) -> pa.Array:
    """Replace comments, scripts and styles with a dummy tag, and escape any "<" inside a tag."""

    def sanitize_match(markup: re.Match) -> str:
        return "<" + markup[2].replace("<", "&lt;") if markup[2] else "<!>"

    is_candidate = pc.match_substring_regex(pages, _OPAQUE_MARKUP_PREFILTER)
    sanitized = [
        _OPAQUE_MARKUP.sub(sanitize_match, page)
        for page in pages.filter(is_candidate).to_pylist()
    ]
    return pc.replace_with_mask(pages, is_candidate, pa.array(sanitized, pa.string()))


def _split_piece(piece: str) -> tuple[str, str]:
    """Split a fragment into tag body and text. A "<" that starts no tag is kept as text; a truncated tag is dropped."""
    tag = _PIECE.match(piece)
    if not tag:
        return "", _decode_entities("<" + piece)
    is_truncated = tag.end(1) == len(piece)
    return "" if is_truncated else tag[1], _decode_entities(piece[tag.end() :])


def _decode_entities(text: str) -> str:
    """Decode HTML entities. If Python rejects an oversized numeric entity, return the text as is so the job continues."""
    try:
        return unescape(text)
    except ValueError:
        return text


def _read_tag(markup: str) -> _Tag:
    tag = _TAG_NAME.match(markup)
    if not tag or (name := tag[2].lower()) in _VOID_ELEMENTS:
        return _Tag()
    attributes = (
        _ATTRIBUTE.findall(markup, tag.end()) if name in ("table", "td") else []
    )
    values = {
        key.lower(): _decode_entities("".join(value)) for key, *value in attributes
    }
    classes = " ".join(["", *values.get("class", "").split(), ""])
    return _Tag(
        name,
        not tag[1],
        bool(tag[1]) or _is_self_closing(markup, tag.end()),
        values.get("id"),
        classes,
    )


def _is_self_closing(markup: str, name_end: int) -> bool:
    """Check whether a tag ends in a slash that is not part of an unquoted attribute value."""
    return markup.endswith("/") and all(
        match.end() < len(markup) for match in _ATTRIBUTE.finditer(markup, name_end)
    )


def _match_tags(tags: list[_Tag], heading_tag: str) -> tuple:
    """Match start and end tags, recording the fragment, row and cell ranges of each table, row, cell and heading."""
    tables, rows, cells, headings = [], [], [], []
    elements_by_tag = {"table": tables, "tr": rows, "td": cells, heading_tag: headings}
    tag_stack, element_stack, open_counts = (
        ["#page"],
        [{"table_no": None}],
        Counter(["#page"]),
    )
    for position, (name, opens, closes, element_id, classes) in enumerate(
        [*tags, _Tag("#page", closes=True)]
    ):
        if opens:
            tag_stack.append(name)
            open_counts[name] += 1
        if opens and name in elements_by_tag:
            table_no = len(tables) if name == "table" else element_stack[-1]["table_no"]
            start = {
                "first_piece": position,
                "first_row": len(rows),
                "first_cell": len(cells),
            }
            element_stack.append(
                {"id": element_id, "classes": classes, "table_no": table_no, **start}
            )
            elements_by_tag[name].append(element_stack[-1])
        closed_tag = None
        while closes and closed_tag != name and open_counts[name]:
            closed_tag = tag_stack.pop()
            open_counts[closed_tag] -= 1
            if closed_tag in elements_by_tag:
                element_stack.pop().update(
                    end_piece=position, end_row=len(rows), end_cell=len(cells)
                )
    return tables, rows, [cell["classes"] for cell in cells], cells, headings
