"""Exact token counts of every prefix of a text, for byte-level BPE tokenizers.

How many tokens has this document, how many its first n characters, and how
much of it fits a budget? One pass answers all three. A prefix's last token
must be one that the tokenizer would leave standing next to the last token of
what comes before it, and only one token fits. So the count of a prefix is one
more than that of a shorter prefix, and dynamic programming over the prefixes
of a word finds them all. Words recur, so their steps are remembered, and a
text's counts are the running sum of its words' steps.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import cache
from itertools import accumulate
from operator import sub

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from cardlake.llm.text import byte_letters, slices

_SPACE = "\t-\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
# How byte-level BPE cuts a text before it looks for tokens.
_PIECE = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACE}\p{{L}}\p{{N}}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
# White space and what follows, up to the end of a word or, if that cannot be told at a glance, of all marks
# and letters: no piece reaches from one such stretch into another.
_STRETCH = re.compile(rf"[{_SPACE}]*+(?:[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]++(?!\w)|[^{_SPACE}]++)|[{_SPACE}]++")
_HEAD = 5  # letters at the start of a piece whose counts are remembered by themselves
_KEPT = 700_000  # stretches, and pairs of tokens, that a worker remembers: about 250 MB


class _Remembered(dict):
    """A function's results for short strings; when there are too many, it starts anew."""

    def __init__(self, function):
        self.function = function

    def __missing__(self, key: str) -> bytes:
        value = self.function(key)
        if len(key) < 100:
            if len(self) >= _KEPT:
                self.clear()
            self[key] = value
        return value


class PrefixCounter:
    """Token counts of prefixes with the tokenizer in one file."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        self.model = tokenizer.model
        specials = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        self.special = regex.compile("|".join(map(regex.escape, sorted(specials, key=len, reverse=True)))) if specials else None
        self.vocabulary = frozenset(tokenizer.get_vocab(with_added_tokens=False))
        self.longest = max(map(len, self.vocabulary))
        self.pairs: dict[tuple[str, str], bool] = {}
        self.heads: dict[str, tuple[list[str], list[int]]] = {}
        self.stretches = _Remembered(self.steps)

    def _stands(self, left: str, right: str) -> bool:
        """Whether the tokenizer leaves these two tokens as they are when they meet."""
        known = self.pairs.get((left, right))
        if known is None:
            if len(self.pairs) >= _KEPT:
                self.pairs.clear()
            found = [t.value for t in self.model.tokenize(left + right)]
            known = self.pairs[left, right] = found == ([left, right] if left else [right])
        return known

    def _piece(self, piece: str) -> list[int]:
        """Tokens in the first 1, 2, ... characters of a piece."""
        letters = byte_letters(piece)
        last, counts = self.heads.get(letters[:_HEAD], ([""], [0]))
        last, counts, vocabulary, stands = last[:], counts[:], self.vocabulary, self.pairs.get
        for end in range(len(last), len(letters) + 1):
            for start in range(end - self.longest if end > self.longest else 0, end):
                token = letters[start:end]
                if token in vocabulary and (stands((last[start], token)) or self._stands(last[start], token)):
                    last.append(token)
                    counts.append(counts[start] + 1)
                    break
            else:
                raise ValueError(f"no token ends {letters[:end]!r}")
            if end == _HEAD and len(self.heads) < _KEPT:
                self.heads[letters[:end]] = last[:], counts[:]
        if len(letters) > len(piece):
            counts = [counts[i] for i in accumulate((len(c.encode()) for c in piece), initial=0)]
        if len(piece) == 3 and _PIECE.fullmatch(piece[:2]) is None:  # 're, 've, 'll: cut off, they are a quote and a letter
            counts[2] = 2
        return counts[1:]

    def steps(self, stretch: str) -> bytes:
        """How much each character of a stretch adds to the count (less than nothing where tokens merge)."""
        if stretch.isalpha() or stretch[0] == " " and stretch[1:].isalpha():
            counts = self._piece(stretch)
        else:
            counts = []
            for piece in _PIECE.findall(stretch):
                base = counts[-1] if counts else 0
                counts += [base + n for n in self._piece(piece)]
            run = regex.match(rf"[{_SPACE}]*", stretch)[0]
            if len(run) > 1:  # a text that ends in white space has it in one piece
                counts[:len(run)] = self._piece(run)
        return array("h", map(sub, counts, [0, *counts])).tobytes()

    def _ordinary(self, text: str) -> np.ndarray:
        return np.cumsum(np.frombuffer(b"".join(map(self.stretches.__getitem__, _STRETCH.findall(text))), "<i2"), dtype=np.int64)

    def counts(self, text: str) -> np.ndarray:
        """Tokens in the first 1, 2, ... characters of a text. A special token's text counts as one token."""
        if self.special is None or not (found := list(self.special.finditer(text))):
            return self._ordinary(text)
        parts, base, start = [], 0, 0
        for m in found:
            before = m.start() - start
            part = self._ordinary(text[start:m.end() - 1])  # until it is complete, it is ordinary text
            parts += [base + part, [base := base + (int(part[before - 1]) if before else 0) + 1]]
            start = m.end()
        return np.concatenate([*parts, base + self._ordinary(text[start:])])


@cache
def _counter(path: str) -> PrefixCounter:
    return PrefixCounter(path)


def count_tokens(text: str, tokenizer: str, budget: int, prefixes: bool = False) -> Column:
    """struct(n_tokens, fitting[, prefix_tokens]) of a text column.

    ``fitting`` is the length in characters of the longest prefix of at most
    ``budget`` tokens. ``prefix_tokens`` stores the count of every prefix, so
    that later questions need no tokenizer: element n is the count of the
    first n characters. NULL counts as an empty text, which has no tokens.
    ``tokenizer`` is a file that every machine has.
    """
    fields = "n_tokens:long,fitting:long" + ",prefix_tokens:array<int>" * prefixes

    @arrow_udf(f"struct<{fields}>")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _counter(tokenizer)
        for batch in slices(batches):
            tokens, fitting, stored = [], [], []
            for x in batch:
                counts = counter.counts(x.as_py())
                tokens.append(int(counts[-1]) if len(counts) else 0)
                within = np.flatnonzero(counts <= budget) if tokens[-1] > budget else ()
                fitting.append(len(counts) if tokens[-1] <= budget else int(within[-1]) + 1 if len(within) else 0)
                if prefixes:
                    stored.append(counts.astype(np.int32))
            columns = [pa.array(tokens, pa.int64()), pa.array(fitting, pa.int64())]
            if prefixes:
                columns.append(pa.array(stored, pa.list_(pa.int32())))
            yield pa.StructArray.from_arrays(columns, ["n_tokens", "fitting", "prefix_tokens"][:len(columns)])

    return count(F.coalesce(F.col(text), F.lit("")))
