"""Encoding and decoding with SentencePiece models, one bounded window at a time.

The encoder walks over the text once and keeps, for every position, the last
piece of the best segmentation that ends there.  A piece is never longer than
the longest in the vocabulary, so only that many recent positions can still be
extended.  Whenever the paths back from all of them meet in one boundary, the
pieces before it are final and are given out, which bounds the memory for texts
of any length.

Unigram models take the path with the highest sum of scores.  In models built
by pair merging a segmentation is the right one exactly if merging would leave
each two neighbouring pieces as they are, so the path takes pieces that
pass this test with their predecessor; at each position there is one.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession, functions as F

from lexiflow.llm.common import slices
from lexiflow.session import read_table

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
CACHED_WORDS = 400_000
CACHED_PAIRS = 1_000_000
_WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


def model_path(name: str = "piece_bpe_32k.model", folder: str | None = None) -> str:
    """Path of a model file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class PieceCodec:
    """Encoder and decoder for the pieces of one model.

    The model file supplies the vocabulary, the scores and the text
    normalization.  ``merges`` tells a pair-merging model from a unigram one.
    """

    def __init__(self, model: bytes, merges: bool | None = None) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.model.get_piece_size()
        texts = [self.model.id_to_piece(i) for i in range(size)]
        special = [self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_unused(i) or self.model.is_byte(i) for i in range(size)]
        self.texts = texts
        self.unknown = self.model.unk_id()
        self.bytes = {int(texts[i][3:5], 16): i for i in range(size) if self.model.is_byte(i)}
        self.byte_of = {i: value for value, i in self.bytes.items()}
        self.silent = {i for i in range(size) if self.model.is_control(i)}
        self.ids = {text: i for i, text in enumerate(texts) if not special[i]}
        self.scores = [self.model.get_score(i) for i in range(size)]
        self.longest = max(map(len, self.ids), default=1)
        ranked = sorted(self.scores[i] for i in self.ids.values())
        self.merges = all(score == int(score) for score in ranked) if merges is None else merges
        self.unknown_score = min(ranked, default=0.0) - UNKNOWN_PENALTY
        self.whole_words = not any(SPACE in text.lstrip(SPACE) for text in self.ids)
        self.known: dict[str, tuple[int, ...]] = {}
        self.endings = {text[-3:] for text in self.ids if len(text) > 3}
        self.pairs: dict[int, bool] = {}
        if self.merges:
            self.halves = {i: self._halves(text) for text, i in self.ids.items()}
            self.formed = [-self.scores[i] if self.halves.get(i) else -1.0 for i in range(size)]

    def encode(self, text: str | None) -> list[int]:
        """Piece ids of ``text``; a null or empty text has none."""
        return self.encode_all([text])[0]

    def encode_all(self, texts: list[str | None]) -> list[list[int]]:
        """Piece ids of each text.  Where no piece crosses a word boundary, each different word is segmented once."""
        normal = [self.model.normalize(text) if text else "" for text in texts]
        if not self.whole_words:
            return [self._joined(text) for text in normal]
        words = [_WORDS.findall(text) for text in normal]
        fresh = {word for row in words for word in row if word not in self.known}
        if len(self.known) + len(fresh) > CACHED_WORDS:
            self.known.clear()
            fresh = {word for row in words for word in row}
        self._learn(sorted(fresh))
        known = self.known
        return [[i for word in row for i in known[word]] for row in words]

    def _learn(self, words: list[str]) -> None:
        """Segment sorted words; what two neighbours have in common at their beginning is walked over once."""
        advance = self._advance_merged if self.merges else self._advance_scored
        starts, pieces, scores = [0], [-1], [0.0]
        before = ""
        for word in words:
            if len(word) > 8 * self.longest:
                self.known[word] = tuple(self._joined(word))
                continue
            shared = 0
            for mine, other in zip(word, before):
                if mine != other:
                    break
                shared += 1
            for column in (starts, pieces, scores):
                del column[shared + 1 :]
            advance(word, shared, len(word), 0, starts, pieces, scores)
            self.known[word] = tuple(self._path(word, starts, pieces, 0, len(word)))
            before = word

    def _joined(self, text: str) -> list[int]:
        """All ids of ``text``; unknown characters in a row are one unknown piece, as within a part."""
        ids: list[int] = []
        for part in self.segments(text):
            again = not self.bytes and ids and ids[-1] == self.unknown == part[0]
            ids += part[1:] if again else part
        return ids

    def segments(self, text: str) -> Iterator[list[int]]:
        """Ids of ``text`` in parts, each given out as soon as no later character can change it."""
        advance = self._advance_merged if self.merges else self._advance_scored
        # of each boundary from ``done`` on: where the last piece before it starts, its id, and the score so far
        starts, pieces, scores = [0], [-1], [0.0]
        done = end = 0
        while end < len(text):
            stop = min(len(text), end + 8 * self.longest)
            advance(text, end, stop, done, starts, pieces, scores)
            end = stop
            meeting = self._meeting(starts, done, end) if end < len(text) else end
            if meeting > done:
                yield self._path(text, starts, pieces, done, meeting)
                cut = meeting - done
                starts, pieces, scores, done = starts[cut:], pieces[cut:], scores[cut:], meeting

    def _advance_scored(self, text: str, end: int, stop: int, done: int, starts: list[int], pieces: list[int], scores: list[float]) -> None:
        """Add the boundaries after ``end`` up to ``stop``, each reached by the path of the highest score."""
        for end in range(end + 1, stop + 1):
            found = (end - 1, self.unknown, -float("inf"))
            for start in range(max(done, end - self.longest), end):
                piece = self.ids.get(text[start:end])
                if piece is not None and (score := scores[start - done] + self.scores[piece]) > found[2]:
                    found = (start, piece, score)
            if text[end - 1] not in self.ids and (score := scores[end - 1 - done] + self.unknown_score) > found[2]:
                found = (end - 1, self.unknown, score)
            for column, value in zip((starts, pieces, scores), found):
                column.append(value)

    def _advance_merged(self, text: str, end: int, stop: int, done: int, starts: list[int], pieces: list[int], scores: list[float]) -> None:
        """Add the boundaries after ``end`` up to ``stop``, each with the one last piece that merging leaves beside its predecessor.

        Short pieces are tried first, and the search ends where no longer piece
        has the text's last three characters.
        """
        piece_of, pairs, endings, longest = self.ids.get, self.pairs, self.endings, self.longest
        for end in range(end + 1, stop + 1):
            start, limit = end, max(done, end - longest)
            while start > limit:
                start -= 1
                part = text[start:end]
                piece = piece_of(part)
                if piece is not None:
                    pair = pieces[start - done] << 24 | piece
                    if pair not in pairs:
                        if len(pairs) >= CACHED_PAIRS:
                            pairs.clear()
                        pairs[pair] = pieces[start - done] < 0 or self._stays(pieces[start - done], piece)
                    if pairs[pair]:
                        break
                if end - start == 3 and part not in endings:
                    start = limit
                    piece = None
            else:
                piece = None
            if piece is None:
                start, piece = end - 1, self.unknown
            starts.append(start)
            pieces.append(piece)
        scores += [0.0] * (stop + 1 - done - len(scores))

    def _meeting(self, starts: list[int], done: int, end: int) -> int:
        """Last boundary that the paths back from all positions still in reach share."""
        fronts = set(range(end - self.longest + 1, end + 1))
        while len(fronts) > 1:
            latest = max(fronts)
            if latest == done:
                return done
            fronts.remove(latest)
            fronts.add(starts[latest - done])
        return max(done, fronts.pop())

    def _path(self, text: str, starts: list[int], pieces: list[int], done: int, end: int) -> list[int]:
        ids: list[int] = []
        while end > done:
            start, piece = starts[end - done], pieces[end - done]
            if piece != self.unknown:
                ids.append(piece)
            elif self.bytes:
                ids += [self.bytes[octet] for octet in reversed(text[start:end].encode("utf-8"))]
            elif not ids or ids[-1] != self.unknown:
                ids.append(piece)
            end = start
        return ids[::-1]

    def _halves(self, text: str) -> tuple[int, int] | None:
        """The two pieces whose merging makes the piece ``text``; None for a single character."""
        parts = list(text)
        while len(parts) > 2:
            pairs = [(-self.scores[i], place) for place in range(len(parts) - 1) if (i := self.ids.get(parts[place] + parts[place + 1])) is not None]
            if not pairs:
                return None
            place = min(pairs)[1]
            parts[place : place + 2] = [parts[place] + parts[place + 1]]
        return tuple(self.ids[part] for part in parts) if len(parts) == 2 and all(part in self.ids for part in parts) else None

    def _stays(self, left: int, right: int) -> bool:
        """Whether merging keeps the boundary between two neighbouring pieces.

        Goes back in time: the piece formed last is taken apart, which leaves
        its half at the boundary, and a merge across the boundary that comes
        before the forming of that piece would have won.
        """
        if self.unknown in (left, right):
            return True
        before = float("inf")
        while True:
            across = self.ids.get(self.texts[left] + self.texts[right])
            if across is not None and -self.scores[across] < before:
                return False
            if self.formed[left] > self.formed[right]:
                before, left = self.formed[left], self.halves[left][1]
            elif self.formed[right] >= 0:
                before, right = self.formed[right] + 0.5, self.halves[right][0]
            else:
                return True

    def decode(self, ids: Iterable[int] | None) -> str:
        """Text of ``ids``.  Bytes that are no valid UTF-8 become replacement characters; null gives an empty text."""
        parts: list[str] = []
        octets = bytearray()
        for piece in ids if ids is not None else ():
            if piece in self.byte_of:
                octets.append(self.byte_of[piece])
                continue
            if octets:
                parts.append(octets.decode("utf-8", "replace"))
                octets.clear()
            if piece not in self.silent:
                parts.append(" ⁇ " if piece == self.unknown else self.texts[piece])
        parts.append(octets.decode("utf-8", "replace"))
        text = "".join(parts).replace(SPACE, " ")
        return text[1:] if text.startswith(" ") else text


@lru_cache(maxsize=2)
def _codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """Piece ids of every text of ``docs``: ``doc_id``, ``ids``, ``n_tokens`` and ``exact``.

    ``exact`` says whether the ids decode to the text again; models that fold
    white space or characters lose such differences.  A null or empty text has
    no ids.  Repeated rows are encoded one by one.  ``model_file`` is read once
    by the caller and travels with the tasks, so workers need no local copy.
    """
    model = docs.sparkSession.sparkContext.broadcast(open(model_file, "rb").read())
    kinds = [pa.int64(), pa.list_(pa.int32()), pa.int32(), pa.bool_()]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model.value)
        for batch in slices(batches):
            texts = batch["text"].to_pylist()
            ids = codec.encode_all(texts)
            exact = [codec.decode(row) == (text or "") for row, text in zip(ids, texts)]
            columns = [batch["doc_id"], ids, [len(row) for row in ids], exact]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "ids", "n_tokens", "exact"])

    columns = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return columns.mapInArrow(run, "doc_id bigint, ids array<int>, n_tokens int, exact boolean")


def decode_documents(encoded: DataFrame, model_file: str) -> DataFrame:
    """``doc_id`` and ``text`` of tables made by :func:`encode_documents`."""
    model = encoded.sparkSession.sparkContext.broadcast(open(model_file, "rb").read())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model.value)
        for batch in slices(batches):
            texts = pa.array([codec.decode(ids.as_py()) for ids in batch["ids"]], pa.string())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], texts], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id bigint, text string")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of the whole ``documents`` table."""
    return encode_documents(read_table(spark, data_dir, "documents"), model_path())
