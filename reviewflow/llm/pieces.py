"""SentencePiece encoding and decoding: the best-scored split of a text into pieces.

Pieces lie in a double-array trie over UTF-8 bytes: from state ``s``, byte ``b``
leads to ``base[s] + b`` if ``check`` names ``s`` there. A Viterbi pass keeps,
for each position, the best sum of log scores that ends there. Characters
that no piece covers fall back to byte pieces, so decoding gives the text back.

In the trie the whitespace marker of a piece is a plain blank. The marker
character itself is then a character without a piece, and survives as bytes.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

MARKER = "▁"
# What a character without a piece costs beyond the rarest piece.
UNKNOWN_PENALTY = 10.0
# Pieces never go on after a blank that follows other characters, so these stretches can be split one by one.
STRETCH = re.compile(r" *[^ ]+| +")
# Stretches that are split side by side: they bound the memory of a task.
STRETCHES_AT_ONCE = 50_000
# Bytes of a UTF-8 character by the upper half of its first byte.
CHAR_WIDTHS = np.array([1] * 12 + [2, 2, 3, 4], np.int32)


class PieceModel:
    """Pieces with ids and log scores. ``byte_ids`` has the id of each of the 256 byte pieces."""

    def __init__(self, pieces: dict[str, tuple[int, float]], byte_ids: list[int]) -> None:
        self.byte_ids = np.array(byte_ids, np.int32)
        surfaces = {i: piece.replace(MARKER, " ").encode() for piece, (i, _) in pieces.items()}
        trie = build_double_array(sorted((surface, i) for i, surface in surfaces.items()))
        self.base, self.check, self.ends = (np.array(column, np.int32) for column in trie)
        surfaces |= {i: bytes([b]) for b, i in enumerate(byte_ids)}
        by_id = [surfaces.get(i, b"") for i in range(max(surfaces) + 1)]
        self.spelling = np.frombuffer(b"".join(by_id), np.uint8)
        self.spelled = np.array([len(surface) for surface in by_id])
        self.spelled_from = np.cumsum(self.spelled) - self.spelled
        self.scores = np.zeros(len(by_id))
        for i, score in pieces.values():
            self.scores[i] = score
        self.unknown = min((score for _, score in pieces.values()), default=0.0) - UNKNOWN_PENALTY
        self.whole_text = any(" " in piece.replace(MARKER, " ").lstrip(" ") for piece in pieces)

    def edges(self, data: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and id of every piece found in ``data``, longest first; id -1 for a character that is no piece.

        ``stop`` has the end of each byte's stretch. All starts walk down the trie together.
        """
        chars = np.flatnonzero((data & 0xC0 != 0x80) & (np.arange(len(data)) < stop)).astype(np.int32)
        width = CHAR_WIDTHS[data[chars] >> 4]
        start, at, state = chars, chars, np.zeros(len(chars), np.int32)
        found = []
        while at.size:
            following = self.base[state] + data[at] + np.int32(1)
            on = self.check[following] == state
            start, at, state = start[on], at[on] + 1, following[on]
            ending = self.ends[state] >= 0
            found.append((start[ending], at[ending], self.ends[state[ending]]))
            inside = at < stop[start]
            start, at, state = start[inside], at[inside], state[inside]
        start, end, piece = (np.concatenate(parts[::-1]) for parts in zip(*found))
        alone = np.zeros(len(data), bool)
        alone[start[end == start + CHAR_WIDTHS[data[start] >> 4]]] = True
        bare = ~alone[chars]
        without = np.full(bare.sum(), -1, np.int32)
        return np.append(start, chars[bare]), np.append(end, (chars + width)[bare]), np.append(piece, without)

    def split(self, stretches: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the best split of each stretch, all in one row, and how many each has.

        The Viterbi pass goes through the places of all stretches side by side.
        Of equal sums the one whose last piece is longest wins.
        """
        encoded = [stretch.encode() for stretch in stretches]
        sizes = np.array([len(stretch) + 1 for stretch in encoded], np.int64)  # each with a byte that separates it
        data = np.frombuffer(b"\0".join([*encoded, b""]), np.uint8)
        begins = (np.cumsum(sizes) - sizes).astype(np.int32)
        stops = begins + sizes.astype(np.int32) - 1
        start, end, piece = self.edges(data, np.repeat(stops, sizes))
        place = end - np.repeat(begins, sizes)[start]
        order = np.argsort(place.astype(np.min_scalar_type(place.max())), kind="stable")
        start, end, piece, place = start[order], end[order], piece[order], place[order]
        score = np.where(piece >= 0, self.scores[piece], self.unknown)
        best, came = np.full(len(data), -np.inf), np.zeros(len(data), np.int64)
        best[begins] = 0.0
        bounds = np.flatnonzero(np.diff(place, prepend=0, append=0))
        for low, high in zip(bounds[:-1], bounds[1:]):
            to = end[low:high]
            total = best[start[low:high]] + score[low:high]
            np.maximum.at(best, to, total)
            winners = np.flatnonzero(total == best[to])[::-1]  # the last one written stays, the longest piece
            came[to[winners]] = low + winners
        taken = np.zeros(len(start), bool)
        at, origin = stops[stops > begins], begins[stops > begins]
        while at.size:
            taken[came[at]] = True
            at = start[came[at]]
            at, origin = at[at > origin], origin[at > origin]
        path = np.flatnonzero(taken)
        path = path[np.argsort(end[path])]
        times = np.where(piece[path] < 0, end[path] - start[path], 1)
        ids = np.where(np.repeat(piece[path], times) < 0, self.byte_ids[spread(data, start[path], times)], np.repeat(piece[path], times))
        owner = np.repeat(np.searchsorted(stops, end[path]), times)
        return ids, np.bincount(owner, minlength=len(stretches))

    def encode(self, texts: Iterable[str]) -> list[np.ndarray]:
        """Ids of whole texts. Each gets a blank in front, as every word has one; an empty text has no ids.

        A stretch that occurs often is split once for all texts.
        """
        numbers: defaultdict[str, int] = defaultdict()
        numbers.default_factory = numbers.__len__
        cut = (lambda text: [text]) if self.whole_text else STRETCH.findall
        used = [np.fromiter(map(numbers.__getitem__, cut(" " + text) if text else ()), np.int32) for text in texts]
        if not numbers:
            return [np.empty(0, np.int32) for _ in used]
        distinct = list(numbers)
        parts = [self.split(distinct[i : i + STRETCHES_AT_ONCE]) for i in range(0, len(distinct), STRETCHES_AT_ONCE)]
        ids, counts = (np.concatenate(part) for part in zip(*parts))
        firsts = np.cumsum(counts) - counts
        return [spread(ids, firsts[which], counts[which]) for which in used]

    def decode(self, ids: np.ndarray) -> str:
        """The text of a row of ids; markers become blanks, and the first blank goes. Broken characters are replaced."""
        return spread(self.spelling, self.spelled_from[ids], self.spelled[ids]).tobytes().removeprefix(b" ").decode(errors="replace")


def spread(values: np.ndarray, first: np.ndarray, times: np.ndarray) -> np.ndarray:
    """The slices of ``values`` that begin at ``first`` and are ``times`` long, one after another."""
    return values[np.repeat(first - np.cumsum(times) + times, times) + np.arange(times.sum())]


def build_double_array(keys: list[tuple[bytes, int]]) -> tuple[list[int], list[int], list[int]]:
    """``base``, ``check`` and the piece that ends at each state, for sorted distinct keys.

    The root is state 0. Each state's children take the first free places that
    fit them all, looked for from where the last state with as many children found its own.
    """
    base, check, ends = [0], [0], [-1]
    tried: dict[int, int] = defaultdict(int)
    todo = [(0, 0, len(keys), 0)]
    while todo:
        state, low, high, depth = todo.pop()
        groups: list[tuple[int, int, int]] = []
        for i in range(low, high):
            key, piece = keys[i]
            if len(key) == depth:
                ends[state] = piece
            elif groups and groups[-1][0] == key[depth]:
                groups[-1] = (key[depth], groups[-1][1], i + 1)
            else:
                groups.append((key[depth], i, i + 1))
        if not groups:
            continue
        steps = [byte + 1 for byte, _, _ in groups]
        offset = tried[len(steps)]
        while any(offset + step < len(check) and check[offset + step] >= 0 for step in steps):
            offset += 1
        tried[len(steps)] = base[state] = offset
        missing = offset + 257 - len(check)
        if missing > 0:
            for column, empty in ((base, 0), (check, -1), (ends, -1)):
                column.extend([empty] * missing)
        for step, (_, start, end) in zip(steps, groups):
            check[offset + step] = state
            todo.append((offset + step, start, end, depth + 1))
    check.extend([-1] * 257)
    return base, check, ends


def load_pieces(model_file: str) -> PieceModel:
    """Read the pieces of a SentencePiece model with byte fallback.

    Unigram models bring log scores. Models of merges only rank their pieces,
    by whole numbers from 0 down; a piece's probability is then taken as
    inverse to its rank (Zipf's law).
    """
    model = SentencePieceProcessor(model_file=model_file)
    ids = range(model.vocab_size())
    byte_ids = [i for i in ids if model.is_byte(i)]
    plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    scores = np.array([model.get_score(i) for i in plain])
    if (scores == np.round(scores)).all():
        shares = 1 / (1 - scores.clip(min=-len(scores)))
        scores = np.log(shares / shares.sum())
    return PieceModel({model.id_to_piece(i): (i, float(score)) for i, score in zip(plain, scores)}, byte_ids)


def default_model_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_texts(docs: DataFrame, model: PieceModel) -> DataFrame:
    """``doc`` (the whole input row) and ``pieces`` (ids) for every row of ``docs``; none for null and empty texts."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        ids = shared.value.encode(text.as_py() or "" for text in texts)
        ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        return pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int32), *ids]))

    return docs.select(F.struct("*").alias("doc"), encode("text").alias("pieces"))


def decode_pieces(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``decoded``, the text of ``pieces``; a null list gives null."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        return pa.array([shared.value.decode(ids.values.to_numpy()) if ids.is_valid else None for ids in lists], pa.string())

    return encoded.withColumn("decoded", decode("pieces"))
