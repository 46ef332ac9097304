"""Strict decoding of model replies.

A reply is valid when the whole text is one JSON value with only space, tab, CR
or LF around it, exactly as Python's ``json.loads`` decides. The decoded fields a
reply can carry are:

* answer replies: ``answer`` (string, or compact JSON text for other values)
* judge replies: ``best_answer``, three ``*_score`` doubles, three reasonings

Two paths give the same struct:

* **JVM path.** The text is wrapped as ``[<text>,"<sentinel>"]`` and given to
  ``try_parse_json``. The parser stops after the first complete value, so only an
  array of exactly two elements ending in the sentinel proves the text was one
  value with nothing after it. Fields come from ``try_variant_get``. It covers
  nearly all replies and stays inside whole-stage code generation.
* **Python path.** What the JVM parser refuses (invalid JSON, ``NaN``/``Infinity``,
  duplicate keys) and non-string answers, whose text form must follow Python's
  number formatting, go to an Arrow-batched UDF that runs ``json.loads`` and words
  the decoder message as Python does, e.g. ``Expecting value: line 1 column 1
  (char 0)``. Every other row reaches it as NULL and costs nothing.
"""

from __future__ import annotations

import json
import math
import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arbiter.schemas import REASONING_FIELDS, SCORE_SERIES
from arbiter.workers import ship_by_value

ship_by_value(__name__)

#: Marks the end of the wrapped text; NUL characters never occur in a valid reply value.
SENTINEL = "\u0000end-of-reply\u0000"
_SENTINEL_JSON = json.dumps(SENTINEL)

#: A string score counts when it is exactly a plain decimal number.
DECIMAL_TEXT_JAVA = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
DECIMAL_TEXT = re.compile(r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)")

DECODED = T.StructType(
    [
        T.StructField("valid", T.BooleanType()),
        T.StructField("kind", T.StringType()),
        T.StructField("has_answer", T.BooleanType()),
        T.StructField("answer", T.StringType()),
        T.StructField("best_answer", T.StringType()),
    ]
    + [T.StructField(s, T.DoubleType()) for s in SCORE_SERIES]
    + [T.StructField(r, T.StringType()) for r in REASONING_FIELDS]
    + [T.StructField("error", T.StringType())]
)
DECODED_FIELDS = tuple(f.name for f in DECODED.fields)

_NUMERIC_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


# ---------------------------------------------------------------- Python path
#: Integers with more digits stay text: Python refuses to convert longer ones, though JSON allows any length.
LONGEST_INTEGER = 600
#: Marks such digits while their value is written as JSON text again.
_DIGITS = "\u0000digits "
_QUOTED_DIGITS = re.compile(re.escape(json.dumps(_DIGITS)[:-1]) + r'(-?[0-9]+)"')


class _LongInteger(str):
    """The digits of an integer too long to convert."""


def _integer(digits: str) -> int | _LongInteger:
    return int(digits) if len(digits) <= LONGEST_INTEGER else _LongInteger(_DIGITS + digits)


def _text(s: str) -> str:
    """``s`` with each lone surrogate as ``?``, since it has no UTF-8 form."""
    return s if s.isascii() else s.encode("utf-8", "replace").decode("utf-8")


def _kind(v) -> str:
    if isinstance(v, dict):
        return "object"
    if isinstance(v, list):
        return "array"
    if isinstance(v, _LongInteger):
        return "number"
    if isinstance(v, str):
        return "string"
    if isinstance(v, bool):
        return "boolean"
    if v is None:
        return "null"
    return "number"


def _score(x):
    if isinstance(x, (bool, _LongInteger)):
        return None
    if isinstance(x, str):
        if not DECIMAL_TEXT.fullmatch(x):
            return None
        x = float(x)
    if isinstance(x, (int, float)):
        try:
            f = float(x)
        except OverflowError:
            return None
        return f if math.isfinite(f) else None
    return None


def decode_text(text: str | None) -> dict | None:
    """Decode one reply with ``json.loads``; integers may have any number of digits."""
    if text is None:
        return None
    out = dict.fromkeys(DECODED_FIELDS)
    try:
        v = json.loads(text, parse_int=_integer)
    except (json.JSONDecodeError, RecursionError) as e:
        out.update(valid=False, has_answer=False, error=str(e))
        return out
    out.update(valid=True, kind=_kind(v), has_answer=False)
    if isinstance(v, dict):
        if "answer" in v:
            a = v["answer"]
            out["has_answer"] = True
            if a is None or isinstance(a, str) and not isinstance(a, _LongInteger):
                out["answer"] = a if a is None else _text(a)
            else:
                plain = json.dumps(a, ensure_ascii=False, separators=(",", ":"))
                out["answer"] = _text(_QUOTED_DIGITS.sub(r"\1", plain))
        b = v.get("best_answer")
        out["best_answer"] = _text(b) if _kind(b) == "string" else None
        for s in SCORE_SERIES:
            out[s] = _score(v.get(s))
        for r in REASONING_FIELDS:
            x = v.get(r)
            out[r] = _text(x) if _kind(x) == "string" else None
    return out


def _decode_batch(texts: pd.Series) -> pd.DataFrame:
    known = texts.notna().to_numpy().nonzero()[0]
    frame = pd.DataFrame([decode_text(t) for t in texts.iloc[known]], columns=list(DECODED_FIELDS), index=known, dtype=object)
    frame = frame.reindex(range(len(texts)))
    for s in SCORE_SERIES:
        frame[s] = frame[s].astype("float64")
    return frame


# The decoder is deterministic. It is declared otherwise only so the optimizer
# keeps its projection as a boundary: filters on the decoded fields are not
# pushed below it, which would inline the JVM parse into every predicate.
_decode_udf = F.pandas_udf(_decode_batch, DECODED).asNondeterministic()


# ---------------------------------------------------------------- JVM path
def _vget(w: Column, path: str, typ: str) -> Column:
    return F.try_variant_get(w, path, typ)


def _typed_string(w: Column, path: str) -> Column:
    f = _vget(w, path, "variant")
    return F.when(F.schema_of_variant(f) == "STRING", _vget(f, "$", "string"))


def _typed_score(w: Column, path: str) -> Column:
    f = _vget(w, path, "variant")
    sch = F.schema_of_variant(f)
    numeric = sch.isin(*_NUMERIC_TYPES) | sch.startswith("DECIMAL")
    text = _vget(f, "$", "string")
    x = (
        F.when(numeric, _vget(f, "$", "double"))
        .when((sch == "STRING") & text.rlike(DECIMAL_TEXT_JAVA), text.try_cast("double"))
    )
    finite = ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
    return F.when(finite, x)


def _wrapped(content: Column) -> Column:
    return F.try_parse_json(F.concat(F.lit("["), content, F.lit("," + _SENTINEL_JSON + "]")))


#: Fields an answer reply needs, and fields a judge reply needs.
ANSWER_PART = ("valid", "kind", "has_answer", "answer", "error")
VERDICT_PART = ("valid", "kind", "best_answer") + SCORE_SERIES + REASONING_FIELDS + ("error",)


def part_schema(fields: tuple) -> T.StructType:
    return T.StructType([DECODED[f] for f in fields])


def _jvm_fields(w: Column, content: Column, fields: tuple) -> tuple[Column, Column]:
    """Return (handled, struct of ``fields``) for the JVM path over the wrapped variant ``w``."""
    one_value = (
        w.isNotNull()
        & (_vget(w, "$[1]", "string") == F.lit(SENTINEL))
        & _vget(w, "$[2]", "variant").isNull()
    )
    head = F.substring(F.ltrim(content, F.lit(" \t\r\n")), 1, 1)
    kind = (
        F.when(head == "{", "object")
        .when(head == "[", "array")
        .when(head == '"', "string")
        .when(head.isin("t", "f"), "boolean")
        .when(head == "n", "null")
        .otherwise("number")
    )
    exprs = {"valid": F.lit(True), "kind": kind, "error": F.lit(None).cast("string")}
    handled = one_value
    if "answer" in fields or "has_answer" in fields:
        a = _vget(w, "$[0].answer", "variant")
        a_type = F.schema_of_variant(a)
        has_answer = (kind == "object") & a.isNotNull()
        plain_answer = (a_type == "STRING") | (a_type == "VOID")
        handled = one_value & ~(has_answer & ~F.coalesce(plain_answer, F.lit(False)))
        exprs["has_answer"] = has_answer
        exprs["answer"] = F.when(a_type == "STRING", _vget(a, "$", "string"))
    if "best_answer" in fields:
        exprs["best_answer"] = _typed_string(w, "$[0].best_answer")
    for s in SCORE_SERIES:
        if s in fields:
            exprs[s] = _typed_score(w, f"$[0].{s}")
    for r in REASONING_FIELDS:
        if r in fields:
            exprs[r] = _typed_string(w, f"$[0].{r}")
    struct = F.struct(*[exprs[name].cast(DECODED[name].dataType).alias(name) for name in fields])
    return F.coalesce(handled, F.lit(False)), struct


def _python_part(content: Column, fields: tuple) -> Column:
    full = _decode_udf(content)
    return F.struct(*[full.getField(f).alias(f) for f in fields])


def decode(content: Column, fields: tuple = DECODED_FIELDS) -> Column:
    """Decoded struct of a reply text (``fields`` of ``DECODED``); NULL when the text is NULL.

    Prefer ``with_decoded`` on a DataFrame: it parses each text once, where this
    single expression may parse it twice.
    """
    handled, jvm = _jvm_fields(_wrapped(content), content, fields)
    py = _python_part(F.when(~handled, content), fields)
    return F.when(content.isNull(), F.lit(None).cast(part_schema(fields))).when(handled, jvm).otherwise(py)


def with_decoded(df: DataFrame, content: Column, name: str, fields: tuple = DECODED_FIELDS) -> DataFrame:
    """Add column ``name``: the decoded struct (``fields``) of ``content``."""
    return with_all_decoded(df, {name: (content, fields)})


def with_all_decoded(df: DataFrame, texts: dict[str, tuple[Column, tuple]]) -> DataFrame:
    """Add the decoded struct of each of ``texts``: its new column's name with its content and the fields to decode.

    The parsed variant, the path choice and both paths' structs are kept as their
    own columns, so a text is parsed once, the generated code stays small, and
    only rows the JVM path cannot settle reach Python. Python decodes all texts of
    a row in one step: each step would keep a Python process of its own per task.
    """
    def part(name: str, x: str) -> str:
        return f"_{name}_{x}"

    df = df.withColumns({part(n, "variant"): _wrapped(content) for n, (content, _) in texts.items()})
    jvm = {n: _jvm_fields(F.col(part(n, "variant")), content, fields) for n, (content, fields) in texts.items()}
    df = df.withColumns({part(n, x): c for n, both in jvm.items() for x, c in zip(("handled", "jvm"), both)})
    df = df.withColumns({part(n, "py"): _decode_udf(F.when(~F.col(part(n, "handled")), content)) for n, (content, _) in texts.items()})

    def decoded(n: str, content: Column, fields: tuple) -> Column:
        py = F.struct(*[F.col(part(n, "py")).getField(f).alias(f) for f in fields])
        return F.when(content.isNull(), F.lit(None).cast(part_schema(fields))).when(F.col(part(n, "handled")), F.col(part(n, "jvm"))).otherwise(py)

    df = df.withColumns({n: decoded(n, *text) for n, text in texts.items()})
    return df.drop(*[part(n, x) for n in texts for x in ("variant", "handled", "jvm", "py")])


def decode_python_only(content: Column) -> Column:
    """The Python path on every row; used to cross-check the JVM path."""
    return _decode_udf(content)
