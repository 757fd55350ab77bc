"""Language identification by cross-parsing entropy.

Each language is described by the suffix automaton of a sample of its
labelled text. A text is parsed against an automaton greedily: the longest
string that occurs in the sample is one phrase, then the next phrase begins.
Text of the sample's language needs few, long phrases. A phrase costs
log2(sample length) bits, so the cheapest language wins.

The automata are tables, and all blocks of a batch of texts walk through them
in step, so a text costs a few table lookups per byte and language.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinlake.llm.bytetext import blocks, text_buffer, text_rows

UNKNOWN = "und"
PARSE_BLOCK = 256


def labelled_samples(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
                     texts: int = 100, chars: int = 250) -> tuple[tuple[str, str], ...]:
    """(language, sample text) pairs: for each language about `texts` pieces of up to `chars` characters.

    Rows without a language, or whose text has no letter, teach nothing. The
    rows are chosen by a hash of their key, so the sample is repeatable and its
    size does not grow with the table. Each piece begins at a random place of
    its text. An empty table gives no language.
    """
    rows = docs.select(F.col(key).alias("k"), F.col(text).alias("t"), F.col(lang).alias("l")).filter("l is not null and t is not null")
    counts = {r["l"]: r["n"] for r in rows.groupBy("l").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return ()
    share = F.create_map(*[F.lit(x) for name, n in counts.items() for x in (name, min(1.0, 3.0 * texts / n))])[F.col("l")]
    rows = rows.withColumn("h", F.pmod(F.xxhash64(F.col("k").cast("string")), F.lit(1 << 30)))
    rows = rows.filter((F.col("h") < share * (1 << 30)) & F.col("t").rlike(r"\p{L}"))
    start = (F.pmod(F.col("h"), F.greatest(F.lit(1), F.length("t") - chars)) + 1).cast("int")
    found: dict[str, list] = {}
    for r in rows.select("l", "h", F.lower(F.substring("t", start, F.lit(chars))).alias("t")).distinct().collect():
        found.setdefault(r["l"], []).append((r["h"], r["t"]))
    return tuple((name, "\n".join(t for _, t in sorted(found[name])[:texts])) for name in sorted(found))


def suffix_automaton(values: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring of values; state 0 is the start."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for v in values:
        new = len(moves)
        moves.append({})
        link.append(0)
        length.append(length[last] + 1)
        p = last
        while p != -1 and v not in moves[p]:
            moves[p][v] = new
            p = link[p]
        if p != -1:
            q = moves[p][v]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                copy = len(moves)
                moves.append(dict(moves[q]))
                link.append(link[q])
                length.append(length[p] + 1)
                link[q] = link[new] = copy
                while p != -1 and moves[p].get(v) == q:
                    moves[p][v] = copy
                    p = link[p]
        last = new
    return moves


@lru_cache(maxsize=1)
def _tables(samples: tuple[tuple[str, str], ...]) -> tuple[np.ndarray, int, list[tuple[np.ndarray, float]]]:
    """The symbol of each byte, the number of symbols, and per language the step table and the bits a phrase costs.

    Symbol 0 stands for a run of anything but letters, the last but one for
    bytes no sample holds, the last for padding. A table entry is twice the next state's row, plus one
    where a new phrase begins.
    """
    raw = [np.frombuffer(text.encode(), np.uint8) for _, text in samples]
    seen = np.unique(np.concatenate(raw))
    kept = [*range(97, 123), *seen[seen >= 128].tolist()]
    symbol = np.zeros(256, np.int32)
    symbol[128:] = len(kept) + 1
    symbol[kept] = np.arange(1, len(kept) + 1)
    width, tables = len(kept) + 3, []
    for data in raw:
        values = _squeeze(symbol[data], np.zeros(1, np.int64))[0]
        moves = suffix_automaton(values.tolist())
        restart = np.ones(width, np.int32)
        for v, state in moves[0].items():
            restart[v] = 2 * state * width + 1
        restart[width - 1] = 0
        table = np.tile(restart, (len(moves), 1))
        for state, row in enumerate(moves):
            for v, to in row.items():
                table[state, v] = 2 * to * width + (state == 0)
        tables.append((table.ravel(), float(np.log2(max(2, len(values))))))
    return symbol, width, tables


def _squeeze(symbols: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The symbols without repeated 0 within a text, and the new starts."""
    keep = np.ones(len(symbols), bool)
    keep[1:] = (symbols[1:] != 0) | (symbols[:-1] != 0)
    keep[starts[starts < len(symbols)]] = True
    return symbols[keep], np.concatenate([[0], np.cumsum(keep)])[starts]


def parse_costs(data: np.ndarray, starts: np.ndarray, samples: tuple[tuple[str, str], ...]) -> np.ndarray:
    """Bits each text (rows) costs in each language (columns). Texts are parsed in blocks of PARSE_BLOCK symbols."""
    symbol, width, tables = _tables(samples)
    costs = np.zeros((len(starts) - 1, len(tables)))
    for a, b in blocks(starts):
        values, at = _squeeze(symbol[data[starts[a] : starts[b]]], starts[a : b + 1] - starts[a])
        n = -(-np.diff(at) // PARSE_BLOCK)
        owner = np.repeat(np.arange(b - a), n)
        first = at[owner] + PARSE_BLOCK * (np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n))
        length = np.minimum(PARSE_BLOCK, at[owner + 1] - first)
        order = np.argsort(-length, kind="stable")
        owner, first, length = owner[order], first[order], length[order]
        active = np.searchsorted(-length, -np.arange(PARSE_BLOCK), "left")  # blocks longer than i
        columns = [values[first[:m] + i] for i, m in enumerate(active)]
        for k, (table, bits) in enumerate(tables):
            state, phrases = np.zeros(len(owner), np.int32), np.zeros(len(owner), np.int32)
            for m, column in zip(active, columns):
                if not m:
                    break
                step = table.take(state[:m] + column)
                phrases[:m] += step & 1
                np.right_shift(step, 1, out=state[:m])
            costs[a:b, k] = bits * np.bincount(owner, phrases, b - a)
    return costs


def language_of(text: Column, samples: tuple[tuple[str, str], ...]) -> Column:
    """struct(lang string, score double) of a text column, whole texts taken.

    The score is the winner's share of the likelihood, all languages equally
    likely beforehand; ties go to the alphabetically first. Null texts, texts
    without a letter, and every text if there are no samples, get `und` and 0.
    """
    @F.arrow_udf("struct<lang:string,score:double>")
    def identify(lowered: pa.Array) -> pa.Array:
        data, starts = text_buffer(lowered)
        costs = parse_costs(data, starts, samples)
        best = costs.argmin(1)
        gap = np.minimum(costs - costs[np.arange(len(costs)), best][:, None], 1000)
        names = pa.array([name for name, _ in samples]).take(pa.array(best))
        return pa.StructArray.from_arrays([names, pa.array(1 / np.exp2(-gap).sum(1))], ["lang", "score"])

    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if not samples:
        return unknown
    known = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    return F.when(known, identify.asNondeterministic()(F.lower(text))).otherwise(unknown)


def with_language(docs: DataFrame, samples: tuple[tuple[str, str], ...], text: str = "text", into: str = "language") -> DataFrame:
    """docs with a struct column of the predicted language and its score. Other columns stay as they are."""
    return text_rows(docs).withColumn(into, language_of(F.col(text), samples))
