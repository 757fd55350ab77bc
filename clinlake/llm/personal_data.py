"""Personal data in text: patterns, and a skip-chain conditional random field.

Patterns find e-mail addresses, IP addresses, card and phone numbers that are
written in full. People also repeat such data in shortened or differently
punctuated form, which no pattern catches. The field labels every token that
looks like data at all. A token's own shape and its neighbours' labels count,
and so does any similar token elsewhere in the text: the two share a
potential that favours one label. Messages pass along all these links until
the labels of a text agree; what the patterns found is fixed.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinlake.llm.bytetext import text_rows

KINDS = ("email", "ip", "card", "phone")
SAMPLE = 4000
SURE = 0.8

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_TOKEN = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*")
_NUMBER = re.compile(r"[+(]?[0-9][0-9 ().-]*")
_LOCAL_SIGNS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_EDGES = ".,;:!?\"'()[]{}<>|"


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    doubled = [2 * int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _emails(text: str) -> list[tuple[int, int]]:
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL_SIGNS:
            start -= 1
        if start < at and (rest := _DOMAIN.match(text, at)):
            found.append((start, rest.end()))
            done = rest.end()
        else:
            done = at + 1
        at = text.find("@", done)
    return found


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, number of the kind, end) of data written in full, in order."""
    found = [(a, 0, b) for a, b in _emails(text)]
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m.group().split("."))]
    for kind, pattern, least, most in ((2, _CARD, 14, 19), (3, _PHONE, 10, 15)):
        for m in pattern.finditer(text):
            digits = re.sub("[^0-9]", "", m.group())
            if least <= len(digits) <= most and (kind == 3 or luhn(digits)):
                found.append((m.start(), kind, m.end()))
    return sorted(found)


def _tokens(text: str, spans: list[tuple[int, int, int]]) -> list[tuple[int, int, str, int]]:
    """(start, end, token, label) of each token with a digit or @; label 0 is none, else the kind's number plus one."""
    out, next_span = [], 0
    for m in _TOKEN.finditer(text):
        token = m.group().strip(_EDGES)
        start = m.start() + m.group().find(token)
        while next_span < len(spans) and spans[next_span][2] <= start:
            next_span += 1
        inside = [k + 1 for a, k, b in spans[next_span : next_span + 4] if a < start + len(token) and b > start]
        label = inside[0] if inside else 0
        if out and out[-1][3] == label and _one_number(text[out[-1][0] : start + len(token)], start - out[-1][1]):
            start = out.pop()[0]
            token = text[start : m.start() + m.group().find(token) + len(token)]
        out.append((start, start + len(token), token, label))
    return out


def _one_number(text: str, gap: int) -> bool:
    """Whether two tokens are parts of one written number: a few signs apart, without a letter, and no longer than a card number."""
    return gap < 3 and _NUMBER.fullmatch(text) is not None and len(re.sub("[^0-9]", "", text)) < 20


def _shape(token: str) -> np.ndarray:
    digits = sum(map(token.count, "0123456789"))
    return np.array([
        1, digits == 0, 0 < digits < 4, 3 < digits < 7, 6 < digits < 10, 9 < digits < 14, 13 < digits < 20, digits > 19, "@" in token,
        "@" in token and "." in token.rpartition("@")[2], token.count(".") == 3, token[:1] == "+", "-" in token, digits < len(token.replace("-", "").replace(".", "")),
        13 < digits < 20 and luhn(re.sub("[^0-9]", "", token))], np.float64)


def _same_as(token: str) -> str | None:
    """What similar tokens have in common: the text of an address or the last digits of a long number. Short tokens are like no other."""
    digits = re.sub("[^0-9]", "", token)
    return token.lower() if "@" in token or token.count(".") == 3 else digits[-7:] if len(digits) > 6 else None


@dataclass(frozen=True)
class Field:
    """Log potentials: label by shape feature, label by next token's label, and label by a similar token's label."""

    shape: np.ndarray
    chain: np.ndarray
    skip: np.ndarray

    def marginals(self, tokens: list[tuple[int, int, str, int]]) -> np.ndarray:
        """Each token's label probabilities once the messages along chain and skip links have settled.

        A label crosses one link a round, so there are no more rounds than tokens.
        """
        own = np.stack([_shape(t[2]) for t in tokens]) @ self.shape.T
        for i, t in enumerate(tokens):
            if t[3]:
                own[i] = -50
                own[i, t[3]] = 0
        links, last = [(i, i + 1, self.chain) for i in range(len(tokens) - 1) if tokens[i + 1][0] - tokens[i][1] < 3], {}
        for i, t in enumerate(tokens):
            if (name := _same_as(t[2])) is not None:
                if name in last:
                    links.append((last[name], i, self.skip))
                last[name] = i
        if links:
            a, b = np.array([x[:2] for x in links]).T
            source, target = np.concatenate([a, b]), np.concatenate([b, a])
            factor = np.stack([x[2] for x in links] + [x[2].T for x in links])
            back = np.roll(np.arange(len(source)), len(links))
            message = np.zeros((len(source), own.shape[1]))
            for _ in range(len(tokens)):
                belief = own.copy()
                np.add.at(belief, target, message)
                sent = (belief[source] - message[back])[:, :, None] + factor
                top = sent.max(1)
                before, message = message, top + np.log(np.exp(sent - top[:, None]).sum(1))
                message -= message.max(1, keepdims=True)
                if np.abs(message - before).max() < 1e-3:
                    break
            np.add.at(own, target, message)
        p = np.exp(own - own.max(1, keepdims=True))
        return p / p.sum(1, keepdims=True)


def fit_field(docs: DataFrame, key: str = "doc_id", text: str = "text", rows: int = SAMPLE) -> Field:
    """A field learned from what the patterns find in about `rows` texts, chosen by a hash of their key.

    Shapes are fitted by logistic regression, links by how often linked tokens
    have each pair of labels. Without any text, nothing is ever labelled.
    """
    texts = text_rows(docs).select(F.col(key).cast("string").alias("k"), F.col(text).alias("t")).filter("t is not null")
    share = min(1.0, rows / max(1, texts.count()))
    texts = texts.filter(F.pmod(F.xxhash64("k"), F.lit(1 << 30)) < int(share * (1 << 30)))

    @F.arrow_udf("array<struct<start:int,end:int,token:string,label:int>>")
    def labelled(texts: pa.Array) -> pa.Array:
        rows = [[dict(zip(("start", "end", "token", "label"), x)) for x in _tokens(t, pattern_spans(t))] for t in texts.to_pylist()]
        return pa.array(rows, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("token", pa.string()), ("label", pa.int32())])))

    n = len(KINDS) + 1
    shapes, labels, chain, skip = [], [], np.ones((n, n)), np.ones((n, n)) + 20 * np.eye(n)
    for row in texts.select(labelled("t").alias("x")).filter("size(x) > 0").orderBy("x").collect():
        last: dict[str, int] = {}
        found = {_same_as(t["token"]) for t in row["x"] if t["label"]} - {None}
        for i, t in enumerate(row["x"]):
            if not t["label"] and _same_as(t["token"]) in found:
                continue  # most likely the same data in another form, so it teaches nothing
            shapes.append(_shape(t["token"]))
            labels.append(t["label"])
            if i and t["start"] - row["x"][i - 1]["end"] < 3:
                chain[row["x"][i - 1]["label"], t["label"]] += 1
            if (name := _same_as(t["token"])) is not None:
                if name in last:
                    skip[last[name], t["label"]] += 1
                    skip[t["label"], last[name]] += 1
                last[name] = t["label"]
    weights = np.zeros((n, len(_shape("0"))))
    weights[0, 0] = 0 if shapes else 50
    if shapes:
        x, y = np.array(shapes), np.eye(n)[labels]
        for _ in range(300):
            p = np.exp((z := x @ weights.T) - z.max(1, keepdims=True))
            weights += 2.0 * ((y - p / p.sum(1, keepdims=True)).T @ x / len(x) - 1e-3 * weights)
    lift = lambda pairs: np.log(pairs / pairs.sum(1, keepdims=True) / (pairs.sum(0) / pairs.sum()))
    return Field(weights, lift(chain), lift(skip))


def all_spans(text: str, field: Field) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """Spans the patterns find, and those together with what the field adds. Added spans don't touch the others."""
    base = pattern_spans(text)
    tokens = _tokens(text, base)
    if all(t[3] for t in tokens):
        return base, base
    added: list[list[int]] = []
    for (start, end, _, label), p in zip(tokens, field.marginals(tokens)):
        kind = int(p.argmax())
        if not label and kind and p[kind] >= SURE:
            if added and added[-1][1] == kind - 1 and start - added[-1][2] < 3 and not text[added[-1][2] : start].strip("( "):
                added[-1][2] = end
            else:
                added.append([start, kind - 1, end])
    return base, sorted(base + [tuple(a) for a in added])


def personal_data_of(text: Column, field: Field) -> Column:
    """struct(base, spans, redacted) of a text column: spans as (first, kind, last) in code points, end exclusive.

    redacted is the text with each span replaced by its kind in brackets; null stays null and has no spans.
    """
    span = pa.list_(pa.struct([("first", pa.int32()), ("kind", pa.string()), ("last", pa.int32())]))

    @F.arrow_udf("struct<base:array<struct<first:int,kind:string,last:int>>,spans:array<struct<first:int,kind:string,last:int>>,redacted:string>")
    def find(texts: pa.Array) -> pa.Array:
        columns: tuple[list, list, list] = ([], [], [])
        for value in texts:
            text = value.as_py()
            found = all_spans(text or "", field)
            for column, spans in zip(columns, found):
                column.append([{"first": a, "kind": KINDS[k], "last": b} for a, k, b in spans])
            at, parts = 0, []
            for a, k, b in found[1]:
                if b > at:
                    parts += [text[at : max(a, at)], f"[{KINDS[k]}]" if a >= at else ""]
                    at = b
            columns[2].append(None if text is None else "".join([*parts, text[at:]]))
        return pa.StructArray.from_arrays([pa.array(columns[0], span), pa.array(columns[1], span), pa.array(columns[2], pa.string())], ["base", "spans", "redacted"])

    return find.asNondeterministic()(text)
