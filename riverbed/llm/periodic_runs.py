"""Find passages in which a text repeats itself again and again, by grammar compression.

A run is a stretch of words with smallest period q that no neighbouring word extends.
The words of a group of texts are compressed by Re-Pair: pairs of neighbours that occur
more than once become a rule, round after round, and what stays of each text is then
joined pair by pair into one balanced tree. Every run crosses the middle of exactly one
rule that contains it, so

* the runs across a rule's middle are computed once, however often the rule is used;
* they are carried over to every place that the rule derives;
* of intervals with the same period, only those that lie in no other are kept.

Spark deals the texts to tasks; a task works on groups of a bounded number of words and
on arrays, in about n log n steps for n words, also where a text is one long repetition.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RUNS_TYPE = "struct<n_words:bigint,runs:array<struct<start:bigint,length:bigint,period:bigint>>,collapsed:string>"

_WORDS_AT_ONCE = 400_000
_PAIRS_AT_ONCE = 1 << 21
#: Compression ends with the round that removes less than this share of the symbols; the tree joins the rest.
_LEAST_GAIN = 0.01


@dataclass
class Grammar:
    """Binary rules over word positions; symbols below ``words`` are words, the others are rules in order of creation.

    ``begin``, ``middle`` and ``end`` give one place in the words that the rule derives.
    """

    words: int
    left: np.ndarray
    right: np.ndarray
    begin: np.ndarray
    middle: np.ndarray
    end: np.ndarray
    layers: list[int]
    roots: np.ndarray


def build_grammar(words: np.ndarray, starts: np.ndarray) -> Grammar:
    """Compress texts that lie end to end in ``words`` and begin at ``starts``; none of them may be empty."""
    count = len(words)
    kinds = int(words.max()) + 1 if count else 0
    symbols, at = words.astype(np.int64), np.arange(count + 1)
    closes = np.zeros(count, bool)
    closes[np.append(starts[1:], count) - 1] = True
    rules: list[tuple[np.ndarray, ...]] = []
    layers, free, repeats = [kinds], kinds, True
    while len(symbols) > len(starts):
        if repeats:
            chosen = _frequent_pairs(symbols, closes, free)
            repeats = len(chosen) > _LEAST_GAIN * len(symbols)
        if not repeats:
            chosen = _every_other(closes)
        pairs = symbols[chosen] * free + symbols[chosen + 1]
        distinct, first, rule = np.unique(pairs, return_index=True, return_inverse=True)
        place = chosen[first]
        rules.append((distinct // free, distinct % free, at[place], at[place + 1], at[place + 2]))
        symbols[chosen] = free + rule
        closes[chosen] = closes[chosen + 1]
        keep = np.ones(len(symbols) + 1, bool)
        keep[chosen + 1] = False
        symbols, closes, at = symbols[keep[:-1]], closes[keep[:-1]], at[keep]
        free += len(distinct)
        layers.append(free)
    columns = [np.concatenate(c) for c in zip(*rules, strict=True)] if rules else [np.empty(0, np.int64)] * 5
    return Grammar(kinds, *columns, layers, symbols)


def _frequent_pairs(symbols: np.ndarray, closes: np.ndarray, free: int) -> np.ndarray:
    """Where to replace pairs: those that repeat, and are at least as frequent as the pairs that they overlap."""
    size = 1 << int(len(symbols) * 2).bit_length()
    # Pairs are counted by a hash; a rare pair that shares the place of another becomes a rule in vain, without harm.
    mixed = (symbols[:-1] * free + symbols[1:]).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    place = (mixed >> np.uint64(64 - size.bit_length() + 1)).astype(np.int64)
    inside = ~closes[:-1]
    often = np.bincount(place[inside], minlength=size)[place]
    rank = np.where(inside & (often > 1), often * size + place, 0)
    padded = np.concatenate([[0], rank, [0]])
    best = (rank > 0) & (rank >= padded[:-2]) & (rank >= padded[2:])
    found = np.flatnonzero(best)
    # Neighbours are both best only where a symbol repeats; there every other pair is taken.
    fresh = np.diff(found, prepend=-2) > 1
    since = found - found[np.maximum.accumulate(np.where(fresh, np.arange(len(found)), 0))] if len(found) else found
    return found[since % 2 == 0]


def _every_other(closes: np.ndarray) -> np.ndarray:
    """The first, third, ... symbol of each text that has a neighbour after it."""
    index = np.arange(len(closes))
    begins = np.concatenate([[True], closes[:-1]])
    since = index - np.maximum.accumulate(np.where(begins, index, 0))
    return index[(since % 2 == 0) & ~closes]


class _Matches:
    """How far equal stretches of words reach, by two polynomial hashes of all prefixes."""

    _PRIMES = (2_147_483_647, 2_147_483_629)

    def __init__(self, words: np.ndarray, seed: int):
        rng = np.random.default_rng(seed)
        self.prefix, self.power = [], []
        for prime in self._PRIMES:
            base, shift = (int(x) for x in rng.integers(1 << 20, prime - 1, 2))
            power = np.ones(1, np.uint64)
            while len(power) <= len(words):
                power = np.concatenate([power, power * np.uint64(pow(base, len(power), prime)) % np.uint64(prime)])
            values = (words.astype(np.uint64) * np.uint64(0x9E3779B1) + np.uint64(shift)) % np.uint64(prime)
            sums = np.cumsum(values * power[: len(words)] % np.uint64(prime), dtype=np.uint64) % np.uint64(prime)
            self.prefix.append(np.concatenate([np.zeros(1, np.uint64), sums]))
            self.power.append(power)

    def equal(self, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether ``length`` words from ``a`` equal those from ``b``, for a < b."""
        same = np.ones(len(a), bool)
        for prime, prefix, power in zip(self._PRIMES, self.prefix, self.power, strict=True):
            p = np.uint64(prime)
            left = (prefix[a + length] + p - prefix[a]) % p * power[b - a] % p
            same &= left == (prefix[b + length] + p - prefix[b]) % p
        return same

    def reach(self, a: np.ndarray, b: np.ndarray, limit: np.ndarray, back: bool = False) -> np.ndarray:
        """The most equal words after a and b (before them, if ``back``), up to ``limit``."""
        low, high = np.zeros_like(limit), limit.copy()
        while (low < high).any():
            half = (low + high + 1) // 2
            shift = half if back else 0
            same = self.equal(a - shift, b - shift, half)
            low, high = np.where(same, half, low), np.where(same, high, half - 1)
        return low


def _crossing(words: np.ndarray, matches: _Matches, rules: Grammar, least: int, times: int) -> tuple[np.ndarray, ...]:
    """Runs across the middle of each rule: (rule, start, end, period), within the place that the rule names.

    A run reaches at least half of its length to one side of the middle. Words there
    equal those one period further on, and so does the word on the other side, which
    gives a short stretch that must recur at the distance of the period.
    """
    gram = 1 + max(0, -(-least * (times - 2) // (2 * times)))
    padded = np.concatenate([words.astype(np.uint64) + np.uint64(1), np.zeros(gram, np.uint64)])
    hashed = np.zeros(len(words) + 1, np.uint64)
    for i in range(gram):
        hashed = hashed * np.uint64(0xD6E8FEB86659FD93) + padded[i : i + len(words) + 1]

    found: list[tuple[np.ndarray, ...]] = []
    large = np.flatnonzero(rules.end - rules.begin >= least)
    for ahead in (True, False):
        side = (rules.end - rules.middle if ahead else rules.middle - rules.begin)[large]
        most = np.minimum((rules.end - rules.begin)[large] // times, 2 * side // times)
        usable, most = large[most > 0], most[most > 0]
        total = np.cumsum(most)
        cuts = np.searchsorted(total, np.arange(_PAIRS_AT_ONCE, total[-1] if len(total) else 0, _PAIRS_AT_ONCE))
        for group in np.split(np.arange(len(usable)), np.unique(cuts)):
            if len(group) == 0:
                continue
            rule, periods = np.repeat(usable[group], most[group]), most[group]
            period = np.arange(len(rule)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
            near = rules.middle[rule] - (1 if ahead else gram - 1)
            far = near + period if ahead else near - period
            # A stretch that would begin before the first word cannot lie in the rule.
            hit = (near >= 0) & (far >= 0) & (far <= len(words))
            hit &= hashed[np.where(hit, near, 0)] == hashed[np.where(hit, far, 0)]
            rule, period = rule[hit], period[hit]
            first = rules.middle[rule] - (0 if ahead else period)
            second = first + period
            after = matches.reach(first, second, rules.end[rule] - second)
            before = matches.reach(first, second, first - rules.begin[rule], back=True)
            start, end = first - before, second + after
            middle = rules.middle[rule]
            run = (end - start >= np.maximum(least, times * period)) & (start < middle) & (end > middle)
            found.append((rule[run], start[run], end[run], period[run]))
    if not found:
        return (np.empty(0, np.int64),) * 4
    rule, start, end, period = (np.concatenate(c) for c in zip(*found, strict=True))
    # Multiples of the smallest period give the same interval.
    order = np.lexsort((period, end, start, rule))
    rule, start, end, period = rule[order], start[order], end[order], period[order]
    new = np.ones(len(rule), bool)
    new[1:] = (np.diff(rule) != 0) | (np.diff(start) != 0) | (np.diff(end) != 0)
    return rule[new], start[new], end[new], period[new]


def _derived(grammar: Grammar, starts: np.ndarray, rule: np.ndarray, start: np.ndarray, end: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, ...]:
    """The rules' runs at every place that the texts derive, as (start, end, period)."""
    count, words = len(grammar.left), grammar.words
    own = np.bincount(rule, minlength=count)
    offset = np.cumsum(own) - own
    holds = np.concatenate([np.zeros(words, bool), own > 0])
    for a, b in zip(grammar.layers[:-1], grammar.layers[1:], strict=True):
        holds[a:b] |= holds[grammar.left[a - words : b - words]] | holds[grammar.right[a - words : b - words]]
    found = []
    symbol, at = grammar.roots, starts
    while True:
        alive = holds[symbol]
        symbol, at = symbol[alive] - words, at[alive]
        if len(symbol) == 0:
            break
        runs = own[symbol]
        which = np.repeat(offset[symbol] - (np.cumsum(runs) - runs), runs) + np.arange(runs.sum())
        moved = np.repeat(at - grammar.begin[symbol], runs)
        found.append((start[which] + moved, end[which] + moved, period[which]))
        second = at + grammar.middle[symbol] - grammar.begin[symbol]
        symbol, at = np.concatenate([grammar.left[symbol], grammar.right[symbol]]), np.concatenate([at, second])
    if not found:
        return (np.empty(0, np.int64),) * 3
    return tuple(np.concatenate(c) for c in zip(*found, strict=True))


def _maximal(start: np.ndarray, end: np.ndarray, period: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """Intervals that lie in no other one with the same period, by start and period."""
    order = np.lexsort((-end, start, period))
    start, end, period = start[order], end[order], period[order]
    reach = np.maximum.accumulate(period * (size + 1) + end)
    new = np.ones(len(start), bool)
    new[1:] = (period * (size + 1) + end)[1:] > reach[:-1]
    start, end, period = start[new], end[new], period[new]
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def find_runs(texts: Sequence[np.ndarray], least: int = 24, times: int = 3) -> list[np.ndarray]:
    """Runs of each text, given as word numbers: rows of (start, length, period) by start, then period.

    A run has at least ``least`` words and ``times`` periods (2 or more).
    """
    if times < 2 or least < 1:
        raise ValueError("a run has at least two periods and one word")
    sizes = np.array([len(t) for t in texts], np.int64)
    filled = np.flatnonzero(sizes)
    none = np.empty((0, 3), np.int64)
    if len(filled) == 0:
        return [none] * len(texts)
    words = np.concatenate([texts[i] for i in filled])
    starts = np.cumsum(sizes[filled]) - sizes[filled]
    grammar = build_grammar(words, starts)
    seed = 1
    while True:
        found = _crossing(words, _Matches(words, seed), grammar, least, times)
        # Unequal stretches with equal hashes would show here, and another hash is taken.
        if all(np.array_equal(words[s : e - p], words[s + p : e]) for _, s, e, p in zip(*found, strict=True)):
            break
        seed += 1
    start, end, period = _maximal(*_derived(grammar, starts, *found), len(words))
    text = np.searchsorted(starts, start, "right") - 1
    rows = np.stack([start - starts[text], end - start, period], axis=1)
    parts = np.split(rows, np.searchsorted(text, np.arange(1, len(filled))))
    out = [none] * len(texts)
    for i, part in zip(filled, parts, strict=True):
        out[i] = part
    return out


class _Numbers(dict):
    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number


def _described(texts: list[bytes | None], least: int, times: int) -> pa.Array:
    split = [t.split() if t else [] for t in texts]
    numbers = _Numbers()
    coded = [np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)) for words in split]
    runs = find_runs(coded, least, times)
    collapsed = []
    for words, found in zip(split, runs, strict=True):
        if len(found):
            change = np.zeros(len(words) + 1, np.int64)
            np.add.at(change, found[:, 0] + found[:, 2], 1)
            np.add.at(change, found[:, 0] + found[:, 1], -1)
            words = compress(words, np.cumsum(change[:-1]) == 0)
        collapsed.append(b" ".join(words))
    rows = np.concatenate(runs) if runs else np.empty((0, 3), np.int64)
    bounds = np.concatenate([[0], np.cumsum([len(r) for r in runs])]).astype(np.int32)
    fields = pa.StructArray.from_arrays([pa.array(rows[:, i]) for i in range(3)], ["start", "length", "period"])
    sizes = pa.array([len(w) for w in split], pa.int64())
    return pa.StructArray.from_arrays(
        [sizes, pa.ListArray.from_arrays(pa.array(bounds), fields), pa.array(collapsed, pa.binary()).cast(pa.string(), safe=False)],
        ["n_words", "runs", "collapsed"],
    )


def with_periodic_runs(docs: DataFrame, text_col: str = "text", out: str = "repetition", least_words: int = 24, least_times: int = 3) -> DataFrame:
    """Add ``out``: the number of words of a text, its periodic runs, and the text without the repetitions.

    Words are separated by white space (U+0020 and U+0009 to U+000D). ``runs`` lists
    (start, length, period) in words, by start and period: every stretch of at least
    ``least_words`` words and ``least_times`` periods that no neighbouring word extends.
    ``collapsed`` holds the words, joined by one space, that lie in no run or in the
    first period of every run around them. A null text and one without words have no
    runs and collapse to an empty text. An existing column named ``out`` is replaced;
    repeated rows are treated alike.
    """

    @F.arrow_udf(RUNS_TYPE)
    def describe(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts, texts, size = [], [], 0
            for text in batch:
                texts.append(text.as_py())
                size += len(texts[-1] or b"")
                if size > 6 * _WORDS_AT_ONCE:
                    parts.append(_described(texts, least_words, least_times))
                    texts, size = [], 0
            parts.append(_described(texts, least_words, least_times))
            yield pa.concat_arrays(parts)

    return docs.withColumn(out, describe(F.col(text_col).cast("binary")))
