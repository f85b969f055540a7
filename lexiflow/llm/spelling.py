"""Groups of words that are spelled almost alike.

The vocabulary of a corpus is a finite set of words, so a minimal acceptor holds
it with shared beginnings and endings.  Composing the acceptor with a transducer
that makes exactly one edit, and with the acceptor again, accepts the pairs of
words that are one edit apart.  The composition splits by its initial states:
the states that a fixed number of letters leads to.  Words behind one such state
are composed in one task, and the number of letters is chosen so that no state
leads to more words than a task should hold.  Where the edit comes earlier, the
rest of both words is equal, so those pairs meet by that rest in an exchange.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from lexiflow.llm.common import slices, stored

MIN_LENGTH = 7
MIN_COUNT = 2
#: How many times as frequent a word's form must be.
FORM_RATIO = 10
#: Most words that one initial state may lead to.
STATE_WORDS = 20_000
_WORDS_AT_A_TIME = 1 << 17


def ascii_lower(text: str) -> str:
    """``text`` with A-Z in lower case and all other characters as they are."""
    return text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")


def word_counts(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts of ``docs``.

    Words are unbroken runs of Latin letters (A-Z, a-z and the characters from
    U+00C0 to U+00FF) of at least ``min_length`` characters, with A-Z in lower case.
    """
    runs = re.compile(f"[a-zÀ-ÿ]{{{min_length},}}")

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for batch in slices(batches):
            for text in batch["text"]:
                found.update(runs.findall(ascii_lower(text.as_py() or "")))
                if len(found) >= _WORDS_AT_A_TIME:
                    yield pa.RecordBatch.from_pydict({"word": list(found), "n": list(found.values())})
                    found.clear()
        yield pa.RecordBatch.from_pydict({"word": pa.array(found, pa.string()), "n": pa.array(found.values(), pa.int64())})

    counted = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "word string, n bigint")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


class Acceptor:
    """Minimal acyclic acceptor of sorted, distinct words."""

    def __init__(self, words: Iterable[str]) -> None:
        self.arcs: list[dict[str, int]] = []
        self.final: list[bool] = []
        self._states: dict[tuple, int] = {}
        self._edited: dict[int, list[tuple[str, str]]] = {}
        open_states: list[tuple[list[bool], dict[str, int]]] = [([False], {})]
        last = ""
        for word in words:
            shared = next((i for i, (a, b) in enumerate(zip(last, word)) if a != b), min(len(last), len(word)))
            self._close(open_states, last, shared)
            open_states.extend(([False], {}) for _ in word[shared:])
            open_states[-1][0][0] = True
            last = word
        self._close(open_states, last, 0)
        self.initial = self._state(*open_states[0])

    def _state(self, final: list[bool], arcs: dict[str, int]) -> int:
        """The one state with these arcs and finality."""
        state = self._states.setdefault((final[0], *arcs.items()), len(self.arcs))
        if state == len(self.arcs):
            self.arcs.append(arcs)
            self.final.append(final[0])
        return state

    def _close(self, open_states: list, word: str, depth: int) -> None:
        while len(open_states) > depth + 1:
            state = self._state(*open_states.pop())
            open_states[-1][1][word[len(open_states) - 1]] = state

    def common(self, left: int, right: int) -> list[str]:
        """Endings that both states accept."""
        found, waiting = [], [("", left, right)]
        while waiting:
            start, left, right = waiting.pop()
            run: list[str] = []
            while True:
                if self.final[left] and self.final[right]:
                    found.append(start + "".join(run))
                letters = self.arcs[left].keys() & self.arcs[right].keys()
                if len(letters) != 1:
                    break
                run.append(*letters)
                left, right = self.arcs[left][run[-1]], self.arcs[right][run[-1]]
            start += "".join(run) if letters else ""
            waiting.extend((start + letter, self.arcs[left][letter], self.arcs[right][letter]) for letter in letters)
        return found

    def edited(self, state: int) -> list[tuple[str, str]]:
        """Pairs of accepted endings of ``state`` that differ by one edit at their first letter."""
        if state not in self._edited:
            arcs, found = self.arcs[state], []
            for letter, after in arcs.items():
                if self.final[state] and self.final[after]:
                    found.append((letter, ""))
                for other, beside in arcs.items():
                    if letter < other:
                        found.extend([(letter + rest, other + rest) for rest in self.common(after, beside)])
                    if letter != other and other in self.arcs[after]:
                        shared = self.common(self.arcs[after][other], beside)
                        found.extend([(letter + other + rest, other + rest) for rest in shared])
            self._edited[state] = found
        return self._edited[state]

    def near_pairs(self) -> Iterator[tuple[str, str]]:
        """Each pair of accepted words that are exactly one inserted, deleted or replaced letter apart, once."""
        waiting = [("", self.initial)]
        while waiting:
            start, state = waiting.pop()
            run = [start]
            while len(self.arcs[state]) == 1 and not self.final[state]:
                [(letter, state)] = self.arcs[state].items()
                run.append(letter)
            start = "".join(run)
            for left, right in self.edited(state):
                yield start + left, start + right
            waiting.extend((start + letter, after) for letter, after in self.arcs[state].items())


_NEAR = "word string, n_near bigint, best struct<less:bigint,word:string>"


def _near_behind_states(words: DataFrame, depth: int) -> DataFrame:
    """Near words that share at least their first ``depth`` letters: their number, and the most frequent one."""
    kind = pa.struct([("less", pa.int64()), ("word", pa.string())])

    def compose(counts: dict[str, int]) -> pa.RecordBatch:
        near: Counter[str] = Counter()
        best: dict[str, tuple[int, str]] = {}
        for pair in Acceptor(counts).near_pairs() if len(counts) > 1 else ():
            for word, other in (pair, pair[::-1]):
                near[word] += 1
                rank = (-counts[other], other)
                if word not in best or rank < best[word]:
                    best[word] = rank
        ranks = pa.array([{"less": less, "word": word} for less, word in (best[word] for word in near)], kind)
        return pa.RecordBatch.from_arrays([pa.array(near, pa.string()), pa.array(near.values(), pa.int64()), ranks], ["word", "n_near", "best"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, counts = None, {}
        for batch in batches:
            for word, n in zip(batch["word"].to_pylist(), batch["n"].to_pylist()):
                if word[:depth] != state:
                    yield compose(counts)
                    state, counts = word[:depth], {}
                counts[word] = n
        yield compose(counts)

    by_state = words.select("word", "n").repartition(F.substring("word", 1, depth)).sortWithinPartitions("word")
    return by_state.mapInArrow(run, _NEAR)


def _near_before_states(words: DataFrame, depth: int) -> DataFrame:
    """Near words whose edit is within the first ``depth`` letters: their number, and the most frequent one.

    Words that lose the letter at the edit, or that lack it, meet with equal
    rests.  At most one word for each letter can meet in one place.
    """
    place = F.explode(F.sequence(F.lit(0), F.least(F.lit(depth - 1), F.length("word"))))
    placed = words.select("word", "n", place.alias("place"))
    letter = F.substring("word", F.col("place") + 1, F.lit(1))
    shorter = F.concat(F.substring("word", F.lit(1), F.col("place")), F.substring("word", F.col("place") + 2, F.length("word")))
    whole = placed.select("place", F.col("word").alias("rest"), F.lit("").alias("letter"), "word", "n")
    without = placed.where(letter != "").select("place", shorter.alias("rest"), letter.alias("letter"), "word", "n")
    met = (
        whole.union(without)
        .groupBy("place", "rest")
        .agg(F.collect_list(F.struct("letter", (-F.col("n")).alias("less"), "word")).alias("words"))
        .where(F.size("words") > 1)
        .select("words", F.substring("rest", F.col("place") + 1, F.lit(1)).alias("following"), F.explode("words").alias("one"))
    )
    # A letter before its own copy is the same edit one place later, where it is counted.
    repeated = lambda long, short: (short["letter"] == "") & (long["letter"] == F.col("following"))
    others = F.filter(
        "words", lambda other: (other["word"] != F.col("one.word")) & ~repeated(other, F.col("one")) & ~repeated(F.col("one"), other)
    )
    best = F.array_min(F.transform("others", lambda other: F.struct(other["less"].alias("less"), other["word"].alias("word"))))
    return (
        met.select("one.word", others.alias("others"))
        .where(F.size("others") > 0)
        .select("word", F.size("others").cast("bigint").alias("n_near"), best.alias("best"))
    )


def _state_depth(words: DataFrame, most: int) -> int:
    """Fewest letters after which no state leads to more than ``most`` of ``words``."""
    depth = 1
    while (words.groupBy(F.substring("word", 1, depth)).count().agg(F.max("count")).first()[0] or 0) > most:
        depth += 1
    return depth


def _roots(forms: DataFrame) -> DataFrame:
    """Last form of each ``word`` of ``forms``, reached by following forms of forms.

    Every step doubles the distance, and a form is more frequent than its word, so steps are few.
    """
    current = stored(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        ahead = current.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(current.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "forms")
        current = moved.select("word", "root")
        if moved.where("next is not null").isEmpty():
            return current


def spelling_variants(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = MIN_COUNT,
    form_ratio: int = FORM_RATIO,
    state_words: int = STATE_WORDS,
) -> DataFrame:
    """Spelling variants among all words of the texts of ``docs``.

    Words have at least ``min_length`` letters and ``min_count`` occurrences in
    all (see :func:`word_counts`).  Two words are near if exactly one inserted,
    deleted or replaced letter lies between them.  Returns per ``word`` its
    occurrences ``n``, the number ``n_near`` of near words, its ``form`` (the most
    frequent near word, if ``form_ratio`` times as frequent as the word; the first
    in code point order among equals; else null) with its occurrences ``form_n``,
    and ``root``, the last form on the way from form to form (the word itself if
    it has none).  Null and empty texts have no words, repeated rows count each
    time, other columns are ignored, and an empty table gives no rows.
    """
    words = stored(word_counts(docs, min_length).where(F.col("n") >= min_count), "words")
    depth = _state_depth(words, state_words)
    near = _near_behind_states(words, depth).union(_near_before_states(words, depth))
    near = near.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))
    frequent = -F.col("best.less") >= form_ratio * F.col("n")
    known = stored(
        words.join(near, "word", "left").select(
            "word",
            F.when(frequent, F.col("best.word")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(frequent, -F.col("best.less")).alias("form_n"),
        ),
        "near-words",
    )
    roots = _roots(known.where("form is not null"))
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
