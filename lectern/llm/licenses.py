"""Detect license notices in documents using word-level alignment against templates."""

import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lectern.llm.alignment import Pair, patience_alignment
from lectern.llm.batches import Batches, slice_by_text_size
from lectern.llm.documents import KEY_COLUMNS, to_valid_utf8_rows
from lectern.llm.license_notices import STANDARD_NOTICES
from lectern.llm.words import WORD_BYTES

MAX_TEMPLATE_CHARS = 16 << 20

# Maximum span of a notice, as a multiple of its template's word count.
_MAX_SPAN_RATIO = 2
_WORD_PATTERN = re.compile(r"[^\W_]+")
_ASCII_WORD_BYTES = WORD_BYTES[:128] + b" " * 128
_NOTICE_TYPE = pa.struct(
    {
        "license": pa.string(),
        "coverage": pa.float64(),
        "n_words": pa.int32(),
        "start": pa.int32(),
        "end": pa.int32(),
    }
)
_SCAN_SCHEMA = pa.schema({"doc_id": pa.int64(), "notices": pa.list_(_NOTICE_TYPE)})


class _Notice(NamedTuple):
    license: str
    coverage: float
    n_words: int
    start: int
    end: int

    def precedence(self) -> tuple:
        """Return a sort key: aligned minus missed words (descending), then license and position."""
        n_missed = round(self.n_words / self.coverage) - self.n_words
        return n_missed - self.n_words, self.license, self.start, self.end, n_missed


@dataclass(frozen=True)
class _Template:
    license: str
    words: list[str]
    needed: int

    @cached_property
    def ascii_counts(self) -> Counter:
        return Counter(word.encode() for word in self.words if word.isascii())

    def could_match(self, present_words: set[bytes]) -> bool:
        """Return whether a text with only these ASCII words could reach the minimum coverage."""
        counts = self.ascii_counts
        n_missing = counts.total() - sum(
            counts[word] for word in present_words & counts.keys()
        )
        return len(self.words) - n_missing >= self.needed


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = STANDARD_NOTICES,
    min_coverage: float = 0.85,
) -> DataFrame:
    """Scan documents for license notices.

    Returns each row's ``doc_id``, best-matching ``license`` and its ``coverage``, ``n_notices``
    and ``notices``.

    ``templates`` maps each license to its template texts, limited to ``MAX_TEMPLATE_CHARS`` in
    total. A notice is a span of text, up to twice as long as a template, in which patience
    alignment matches at least ``min_coverage`` of the template's words in order. Matching ignores
    case, punctuation and line breaks. Each notice has a license, a coverage, an aligned word count
    (``n_words``), and ``start`` and ``end`` offsets in code points. Notices are sorted best first
    by aligned minus missed words, with ties broken by license name. When notices overlap, only the
    best one is kept.

    Null or empty text yields no notices, a null license and a coverage of 0. Duplicate rows get
    identical results, and other columns are dropped. Each text is read in full, in a single pass
    with no shuffle.
    """
    if not 0 < min_coverage <= 1:
        raise ValueError(
            f"min_coverage must be above 0 and at most 1, not {min_coverage}."
        )
    template_texts = [
        (name, text) for name, texts in templates.items() for text in texts
    ]
    if sum(len(text) for _, text in template_texts) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"The templates are longer than {MAX_TEMPLATE_CHARS} characters in all."
        )
    tokenized_templates = [
        _Template(name, words, math.ceil(round(min_coverage * len(words), 9)))
        for name, text in template_texts
        if (words := _tokenize(text))
    ]
    scan = partial(_scan_batches, templates=tokenized_templates)
    scanned = (
        to_valid_utf8_rows(docs)
        .drop(*KEY_COLUMNS)
        .mapInArrow(scan, from_arrow_schema(_SCAN_SCHEMA))
    )
    best_notice = F.get("notices", 0)
    return scanned.select(
        "doc_id",
        best_notice["license"].alias("license"),
        F.coalesce(best_notice["coverage"], F.lit(0.0)).alias("coverage"),
        F.size("notices").cast("long").alias("n_notices"),
        "notices",
    )


def _tokenize(text: str) -> list[str]:
    """Return exactly one lowercase token per regex match, even if lowercasing adds characters."""
    return " ".join(_WORD_PATTERN.findall(text)).lower().split()


def _scan_batches(batches: Batches, templates: Sequence[_Template]) -> Batches:
    vocabulary = {word for template in templates for word in template.ascii_counts}

    def scan_text(text: str) -> list[_Notice]:
        tokens = text.lower().encode().translate(_ASCII_WORD_BYTES).split()
        present_words = vocabulary.intersection(tokens)
        candidates = [
            template for template in templates if template.could_match(present_words)
        ]
        return _find_notices(text, candidates) if candidates else []

    for batch in slice_by_text_size(batches):
        notices = [scan_text(text or "") for text in batch["text"].to_pylist()]
        yield pa.record_batch([batch["doc_id"], notices], schema=_SCAN_SCHEMA)


def _find_notices(text: str, templates: Sequence[_Template]) -> list[_Notice]:
    words = _tokenize(text)
    spans = [match.span() for match in _WORD_PATTERN.finditer(text)]
    candidates = {
        _Notice(
            template.license,
            len(pairs) / len(template.words),
            len(pairs),
            start=spans[pairs[0][0]][0],
            end=spans[pairs[-1][0]][1],
        )
        for template in templates
        for pairs in _find_alignments(words, template)
    }
    selected, covered_mask = [], bytearray(len(text))
    for notice in sorted(candidates, key=_Notice.precedence):
        if 1 not in covered_mask[notice.start : notice.end]:
            covered_mask[notice.start : notice.end] = b"\x01" * (
                notice.end - notice.start
            )
            selected.append(notice)
    return selected


def _find_alignments(words: Sequence[str], template: _Template) -> Iterator[list[Pair]]:
    """Align the template with each candidate window and yield alignments with enough coverage.

    Only a limited number of words may be missed, so a window must start with one of the template's
    leading words.
    """
    prefix_words = set(template.words[: len(template.words) - template.needed + 1])
    vocabulary = set(template.words)
    positions = [pos for pos, word in enumerate(words) if word in vocabulary]
    for start, min_end in zip(positions, positions[template.needed - 1 :]):
        if words[start] not in prefix_words:
            continue
        # Try the narrow window first so that words after the notice are not picked as anchors.
        for width in (len(template.words), _MAX_SPAN_RATIO * len(template.words)):
            if min_end - start < width:
                pairs = patience_alignment(words[start : start + width], template.words)
                if len(pairs) >= template.needed:
                    yield [(start + pos, template_pos) for pos, template_pos in pairs]
                if len(pairs) == len(template.words):
                    break
