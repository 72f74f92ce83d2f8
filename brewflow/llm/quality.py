"""Line-level quality filtering: remove lines that fail the rules, and reject documents that lose too much text.

Runs in a single pass over the documents, with no shuffle.
"""

import re
from collections import Counter
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewflow.llm.steps import to_utf8_bytes, with_udf_columns

LINE_REJECT_REASONS = ("navigation", "boilerplate", "punctuation")

# Characters typical of markup and decoration rather than prose.
SYMBOLS = b"#*$%&|<>"

# Separators between menu entries, and navigation labels that take up a whole line.
_MENU_SEPARATOR = re.compile(r"[|»›•·]| [>/] ")
_MENU_LABEL = re.compile(
    r"\W*(home|menu|search|share|print|subscribe|contact us|about us|(log|sign) ?(in|out|up)|(next|previous)( page)?"
    r"|read more|click here|back to top|skip to (main )?content|page \d+( of \d+)?)\W*"
)

# Phrases found in legal notices, consent banners and placeholder text.
_BOILERPLATE_NOTICE = re.compile(
    r"all rights reserved|copyright (\(c\)|\d{4})|©|licensed under|spdx-license-identifier|privacy policy"
    r"|terms of (use|service)|cookie policy|uses? cookies|enable javascript|our newsletter|lorem ipsum"
)

_SENTENCE_ENDS = tuple(".!?…:;。！？؟।")
_CLOSING_PUNCTUATION = "\"')]”’»」』"
_CLAUSE_PUNCTUATION = re.compile(f"[,，、{''.join(_SENTENCE_ENDS)}]")
_REPEATED_PUNCTUATION = re.compile(r"[!?]{2,}")

_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    + "".join(f"n_{reason}_lines long, " for reason in LINE_REJECT_REASONS)
    + "lost_share double, clean_text binary"
)


@dataclass(frozen=True)
class QualityRules:
    """Document-level and line-level quality thresholds."""

    min_words: int = 50
    # Maximum percentage of a document's words that may be covered by repeated word trigrams.
    max_repeat_percent: int = 50
    # Maximum fraction of a document's word characters that line filtering may remove.
    max_lost_share: float = 0.3
    # Lines below the minimum word count need terminal punctuation; lines above the maximum need some punctuation.
    min_open_line_words: int = 8
    max_unpunctuated_words: int = 100
    # Maximum number of symbols and punctuation runs (such as "!!") per word in a line.
    max_marks_per_word: float = 0.5
    max_menu_entry_words: int = 4
    # Longer lines that contain a boilerplate phrase are treated as prose that merely mentions it.
    max_notice_words: int = 30


def clean_lines(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add quality metrics, ``clean_text`` and the ``kept`` flag to each document.

    Words are split on ASCII whitespace and lines on ``\\n``. These metrics are computed on the original text:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (characters in ``SYMBOLS``);
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words covered by repeated word trigrams, including the first occurrence;
    - ``base_failed``: the document has too few words or too many repeated words.

    ``clean_text`` omits rejected lines (see :func:`get_line_reject_reason`) and preserves blank lines.
    ``n_navigation_lines``, ``n_boilerplate_lines`` and ``n_punctuation_lines`` count the rejected lines, and
    ``lost_share`` is their fraction of ``word_chars``. A document is kept unless ``base_failed`` is true or
    ``lost_share`` exceeds ``rules.max_lost_share``.

    Rows are evaluated independently and never truncated, so duplicate rows get identical results. Null or empty text
    is left unchanged, has zero metrics and is not kept. Other columns pass through, including nulls, unless an output
    column of the same name overwrites them. Empty input produces empty output.
    """
    metrics_df = with_udf_columns(
        docs,
        partial(_compute_quality_metrics, rules),
        [to_utf8_bytes()],
        _METRICS_SCHEMA,
    )
    n_words = F.col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    return metrics_df.withColumns(
        {
            "clean_text": F.col("clean_text").cast("string"),
            "base_failed": base_failed,
            "kept": ~base_failed & (F.col("lost_share") <= rules.max_lost_share),
        }
    )


def get_line_reject_reason(
    line: bytes, n_words: int, is_duplicate: bool, rules: QualityRules
) -> str | None:
    """Return the first rule that a non-blank line fails, or None if it passes them all.

    - ``navigation``: a menu label, or at least three short entries delimited by menu separators.
    - ``boilerplate``: a short notice, or a duplicate line of three or more words.
    - ``punctuation``: a short line without terminal punctuation, a long line without any clause punctuation, or a line
      with too many symbols and punctuation runs per word.
    """
    text = line.decode(errors="replace").strip().lower()
    n_entries = len(_MENU_SEPARATOR.findall(text)) + 1
    is_menu = (
        n_entries >= 3
        and n_words - (n_entries - 1) <= n_entries * rules.max_menu_entry_words
    )
    if is_menu or _MENU_LABEL.fullmatch(text):
        return "navigation"
    if (is_duplicate and n_words >= 3) or (
        n_words <= rules.max_notice_words and _BOILERPLATE_NOTICE.search(text)
    ):
        return "boilerplate"
    is_fragment = n_words < rules.min_open_line_words and not text.rstrip(
        _CLOSING_PUNCTUATION
    ).endswith(_SENTENCE_ENDS)
    is_run_on = (
        n_words > rules.max_unpunctuated_words and not _CLAUSE_PUNCTUATION.search(text)
    )
    n_marks = _count_symbols(line) + len(_REPEATED_PUNCTUATION.findall(text))
    return (
        "punctuation"
        if is_fragment or is_run_on or n_marks > rules.max_marks_per_word * n_words
        else None
    )


def _compute_quality_metrics(rules: QualityRules, text: bytes | None) -> tuple:
    words = []
    valid_lines = []
    seen_lines = set()
    reject_counts = Counter()
    word_chars = removed_chars = n_dup_lines = 0
    for line in (text or b"").split(b"\n"):
        if line_words := line.split():
            line_chars = len(b"".join(line_words).decode(errors="replace"))
            is_duplicate = line in seen_lines
            seen_lines.add(line)
            words += line_words
            word_chars += line_chars
            n_dup_lines += is_duplicate
            if reason := get_line_reject_reason(
                line, len(line_words), is_duplicate, rules
            ):
                reject_counts[reason] += 1
                removed_chars += line_chars
                continue
        valid_lines.append(line)
    metrics = (
        len(words),
        word_chars,
        _count_symbols(text or b""),
        n_dup_lines,
        _count_repeat_words(words),
    )
    clean_text = None if text is None else b"\n".join(valid_lines)
    return (
        *metrics,
        *[reject_counts[reason] for reason in LINE_REJECT_REASONS],
        removed_chars / max(word_chars, 1),
        clean_text,
    )


def _count_symbols(text: bytes) -> int:
    return len(text) - len(text.translate(None, SYMBOLS))


def _count_repeat_words(words: list[bytes]) -> int:
    if len(words) < 4:
        return 0
    first_index_by_trigram: dict[tuple, int] = {}
    trigrams = zip(words, words[1:], words[2:])
    first_indices = np.fromiter(
        map(first_index_by_trigram.setdefault, trigrams, range(len(words))), np.int64
    )
    is_repeated = np.bincount(first_indices)[first_indices] > 1
    return int(np.count_nonzero(np.convolve(is_repeated, [1, 1, 1])))
