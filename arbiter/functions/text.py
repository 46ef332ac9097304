"""Prompt sections as native column expressions.

A record's prompt is the content of its first chat message. It normally holds
instructions, a question marker line, an earlier answer, and supporting chunks.
Every section is cut with ``instr``/``substr`` (1-based code-point positions) so
the whole extraction stays in one code-generated projection.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The section markers, matched case-sensitively at their first occurrence.
QUESTION_MARKER = "Question:"
ANSWER_MARKER = "Answer from the finetuning:"
CHUNKS_MARKER = "Relevant Information Chunks::"

#: The 29 characters Python's ``str.isspace`` accepts: tab, LF, VT, FF, CR, the four
#: information separators U+001C-U+001F, space, NEL, NBSP, Ogham space mark,
#: U+2000-U+200A, line and paragraph separators, narrow NBSP, medium math space and
#: ideographic space. ``strip`` removes exactly these from both ends.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

#: The question: text between ``Question:`` + LF and the next LF + ``Answer``.
QUESTION_PATTERN = r"(?s)Question:\n(.*?)\nAnswer"


def strip(col: Column) -> Column:
    """Trim leading and trailing white space as Python's ``str.strip()`` does."""
    return F.btrim(col, F.lit(WHITESPACE))


def words(col: Column) -> Column:
    """All runs of letters and digits in order, lower-cased."""
    return F.transform(F.regexp_extract_all(col, F.lit(r"[\p{L}\p{N}]+"), F.lit(0)), F.lower)


def first_content(messages: Column) -> Column:
    """Content of message 0, or '' when messages is NULL or empty or the content is NULL."""
    return F.coalesce(F.get(messages, 0).getField("content"), F.lit(""))


def _pos(c: Column, marker: str) -> Column:
    return F.instr(c, marker)


def question(messages: Column) -> Column:
    """The stripped question, NULL without a match or unless there is exactly one message."""
    c = F.get(messages, 0).getField("content")
    single = (F.size(messages) == 1) & c.isNotNull()
    return F.when(single & c.rlike(QUESTION_PATTERN), strip(F.regexp_extract(c, QUESTION_PATTERN, 1)))


def instructions(messages: Column) -> Column:
    """Stripped text before the question marker; '' without the marker."""
    c = first_content(messages)
    q = _pos(c, QUESTION_MARKER)
    return F.when(q > 0, strip(F.substring(c, F.lit(1), q - 1))).otherwise(F.lit(""))


def full_message(messages: Column) -> Column:
    """Stripped text from the question marker (included) to the end; '' without it."""
    c = first_content(messages)
    q = _pos(c, QUESTION_MARKER)
    return F.when(q > 0, strip(F.substring(c, q, F.length(c)))).otherwise(F.lit(""))


def context_chunks(messages: Column) -> Column:
    """Stripped text after the chunks marker (excluded), as one string; '' without it."""
    c = first_content(messages)
    k = _pos(c, CHUNKS_MARKER)
    start = k + len(CHUNKS_MARKER)
    return F.when(k > 0, strip(F.substring(c, start, F.length(c)))).otherwise(F.lit(""))


def prior_answer(messages: Column, keep_last_char_bug: bool = True) -> Column:
    """Stripped text between the answer marker and the chunks marker.

    In 0-based terms the slice is ``c[s:e]`` with ``s`` just past the answer marker and
    ``e`` the chunks marker's position. Without a chunks marker ``e`` is ``len(c) - 1``,
    losing the last character, as the evaluation has always done; pass
    ``keep_last_char_bug=False`` to run to the true end instead.
    """
    c = first_content(messages)
    a = _pos(c, ANSWER_MARKER)
    k = _pos(c, CHUNKS_MARKER)
    s0 = a - 1 + len(ANSWER_MARKER)
    tail = F.length(c) - (1 if keep_last_char_bug else 0)
    e0 = F.when(k > 0, k - 1).otherwise(tail)
    return F.when((a > 0) & (e0 > s0), strip(F.substring(c, s0 + 1, e0 - s0))).otherwise(F.lit(""))


def reference_text(reference_answer: Column) -> Column:
    """The reference reply text, exactly as stored."""
    return reference_answer.getField("answer")


def section_columns(messages: str = "messages", reference_answer: str = "reference_answer") -> dict:
    """The six extracted text columns, by name, for one ``select``/``withColumns``."""
    m = F.col(messages)
    return {
        "question": question(m),
        "instructions": instructions(m),
        "full_message": full_message(m),
        "context_chunks": context_chunks(m),
        "prior_answer": prior_answer(m),
        "reference_text": reference_text(F.col(reference_answer)),
    }
