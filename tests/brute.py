"""A plain-Python evaluator written straight from the evaluation's rules.

It shares no code with the Spark implementation and serves as the oracle for
tests: pandas for the tables, ``json.loads`` for decoding, string methods for
the prompt sections.
"""

from __future__ import annotations

import json
import math
import re

import pandas as pd
import pyarrow.parquet as pq

Q, A, K = "Question:", "Answer from the finetuning:", "Relevant Information Chunks::"
WS = "".join(ch for ch in map(chr, range(0x110000)) if ch.isspace())


def read(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def content(messages):
    if not messages:
        return ""
    c = messages[0].get("content")
    return c if c is not None else ""


def sections(messages, reference_answer):
    c = content(messages)
    out = {}
    single = messages is not None and len(messages) == 1 and messages[0].get("content") is not None
    q = None
    if single:
        i = c.find("Question:\n")
        if i >= 0:
            j = c.find("\nAnswer", i + len("Question:\n"))
            if j >= 0:
                q = c[i + len("Question:\n"):j].strip(WS)
    out["question"] = q
    i = c.find(Q)
    out["instructions"] = c[:i].strip(WS) if i >= 0 else ""
    out["full_message"] = c[i:].strip(WS) if i >= 0 else ""
    k = c.find(K)
    out["context_chunks"] = c[k + len(K):].strip(WS) if k >= 0 else ""
    a = c.find(A)
    if a < 0:
        out["prior_answer"] = ""
    else:
        s = a + len(A)
        e = k if k >= 0 else len(c) - 1
        out["prior_answer"] = c[s:e].strip(WS) if e > s else ""
    out["reference_text"] = (reference_answer or {}).get("answer") if reference_answer else None
    return out


def decode(text):
    try:
        return True, json.loads(text), None
    except json.JSONDecodeError as e:
        return False, None, str(e)


def score(x):
    if isinstance(x, bool):
        return None
    if isinstance(x, str):
        if not re.fullmatch(r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)", x):
            return None
        x = float(x)
    if isinstance(x, (int, float)):
        try:
            f = float(x)
        except OverflowError:
            return None
        return f if math.isfinite(f) else None
    return None


def answer_text(v):
    a = v["answer"]
    if a is None or isinstance(a, str):
        return a
    return json.dumps(a, ensure_ascii=False, separators=(",", ":"))
