"""Tokenizing many texts with a tokenizer whose tokens never span white space.

Running a tokenizer over every text repeats the same work for every occurrence
of a word. Here texts are cut into units that the tokenizer would treat
separately anyway; each distinct unit is encoded once per task and its ids are
copied to every place where it stands.
"""

from __future__ import annotations

import numpy as np
from tokenizers import Tokenizer, pre_tokenizers

from clinlake.llm.bytetext import LOWER, blocks, prefix_hashes, span_hashes

#: 0 white space, 1 letters, 2 digits (one a unit), 3 anything else; bytes from 0x80 count as letters.
KIND = np.full(256, 3, np.uint8)
KIND[[0x20, *range(0x09, 0x0E)]] = 0
KIND[[*range(65, 91), *range(97, 123), *range(128, 256)]] = 1
KIND[48:58] = 2
#: Units encoded at a time; the tokenizer needs much memory for each.
LEARN = 4000


def unit_bounds(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each unit, whether it is plain, and for each text the index of its first unit.

    A unit is a run of letters, a digit or a run of other signs. Stretches
    between white space that hold an apostrophe, the sign pair <| or letters
    beyond Latin-1 stay whole, as the tokenizer's rules may join their parts.
    """
    kind = KIND[data]
    before = np.concatenate([[0], data[:-1]]) if len(data) else data
    after = np.concatenate([data[1:], [0]]) if len(data) else data
    latin = ((data == 0xC3) & (after >= 0x80) & (after != 0x97) & (after != 0xB7)) | ((before == 0xC3) & (data >= 0x80) & (data < 0xC0))
    odd = np.flatnonzero(((data >= 0x80) & ~latin) | (data == 0x27) | ((data == 0x7C) & (before == 0x3C)))
    if len(odd):
        space = np.flatnonzero(kind == 0)
        at = np.searchsorted(space, odd)
        left = np.where(at > 0, np.append(space, 0)[at - 1] + 1, 0)
        right = np.append(space, len(data))[at]
        cover = np.bincount(left, minlength=len(data) + 1) - np.bincount(right, minlength=len(data) + 1)
        kind[np.cumsum(cover[:-1]) > 0] = 4
    new = np.ones(len(data) + 1, bool)
    new[1:-1] = (kind[1:] != kind[:-1]) | (kind[1:] == 2)
    new[starts] = True
    bounds = np.flatnonzero(new)
    real = kind[bounds[:-1]] != 0
    first = bounds[:-1][real]
    return first, bounds[1:][real], kind[first] != 4, np.searchsorted(first, starts)


class UnitEncoder:
    """Token ids of texts, each followed by an end id. Forgets its units when it holds more than `most`."""

    def __init__(self, path: str, end_id: int, most: int = 120_000):
        self.tokenizer, self.end_id, self.most = Tokenizer.from_file(path), end_id, most
        self.plain = Tokenizer.from_file(path)  # for units that need neither normalising nor splitting
        self.plain.normalizer = None
        self.plain.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.forget()

    def forget(self) -> None:
        self.place = {}
        self.flat = np.full(1 << 16, self.end_id, np.uint32)
        self.used, self.at, self.count = 1, np.zeros(1 << 14, np.int64), 1
        self.size = np.ones(1 << 14, np.int64)

    def _learn(self, hashes: list[int], ids: np.ndarray, sizes: np.ndarray) -> None:
        end, count = self.used + len(ids), self.count + len(sizes)
        if end > len(self.flat):
            self.flat = np.concatenate([self.flat, np.zeros(end + len(self.flat), np.uint32)])
        if count > len(self.at):
            more = np.zeros(count + len(self.at), np.int64)
            self.at, self.size = np.concatenate([self.at, more]), np.concatenate([self.size, more])
        self.flat[self.used : end] = ids
        self.at[self.count : count] = self.used + np.cumsum(sizes) - sizes
        self.size[self.count : count] = sizes
        self.place.update(zip(hashes, range(self.count, count)))
        self.used, self.count = end, count

    def _learn_plain(self, hashes: list[int], units: list[bytes]) -> None:
        """Encode units in one go; each ends with the only token that closes a word."""
        ids = np.array(self.plain.encode_batch_fast([b" ".join(units).decode().lower()], add_special_tokens=False)[0].ids, np.uint32)
        ends = np.flatnonzero(self.ends[ids])
        if len(ends) != len(units):
            raise ValueError("the tokenizer doesn't close every word with one token")
        self._learn(hashes, ids, np.diff(ends, prepend=-1))

    def _learn_whole(self, hashes: list[int], units: list[bytes]) -> None:
        found = [x.ids for x in self.tokenizer.encode_batch_fast([u.decode() for u in units], add_special_tokens=False)]
        self._learn(hashes, np.array([i for ids in found for i in ids], np.uint32), np.array([len(ids) for ids in found], np.int64))

    def encode(self, data: np.ndarray, starts: np.ndarray):
        """Yields (first text, ids end to end, start of each text's ids) for one block of texts after another."""
        for a, b in blocks(starts, 500_000):
            part, at = data[starts[a] : starts[b]], starts[a : b + 1] - starts[a]
            first, last, plain, text = unit_bounds(part, at)
            hashes, where, inverse = np.unique(span_hashes(prefix_hashes(LOWER[part]), first, last), return_index=True, return_inverse=True)
            if len(self.place) > self.most:
                self.forget()
            keys = hashes.tolist()
            new = np.array([i for i, h in enumerate(keys) if h not in self.place], np.int64)
            simple, raw = plain[where[new]], part.tobytes()
            for own, learn in ((new[simple], self._learn_plain), (new[~simple], self._learn_whole)):
                for some in np.split(own, range(LEARN, len(own), LEARN)) if len(own) else ():
                    spots = where[some]
                    learn([keys[i] for i in some.tolist()], [raw[i:j] for i, j in zip(first[spots].tolist(), last[spots].tolist())])
            known = np.fromiter(map(self.place.__getitem__, keys), np.int64, len(keys))
            units = np.insert(known[inverse], text[1:], 0)
            sizes = self.size[units]
            ends = np.cumsum(sizes)
            ids = self.flat[np.repeat(self.at[units] - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)]
            yield a, ids, np.concatenate([[0], ends])[text + np.arange(len(text))]
