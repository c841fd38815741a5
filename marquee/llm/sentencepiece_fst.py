"""SentencePiece encoding and decoding as a weighted finite-state transducer.

Three transducers are compiled from a model file and composed with each input:

* the normaliser puts a space mark in front of the text and writes spaces as marks;
* the lexicon reads characters and writes a piece wherever one ends;
* the fallback reads a character that no piece covers and writes its bytes as pieces.

The encoding is the shortest path in the tropical semiring (weights add along a path, the
least sum wins). In a unigram model an arc weighs minus its piece's score. In a BPE model a
sequence of pieces is what merging yields exactly if each two neighbours are what merging
yields for their joint text; so an arc weighs nothing after a piece it can follow and
infinity after any other, and one finite path is left. Both agree with the sentencepiece
library id by id.

As no piece crosses from a character into a following space, paths of pre-tokens join to paths
of texts, and each distinct pre-token is composed once per block.

Defined results: NULL and empty texts have no ids and decode to empty text; U+2581 in a text
is a space to the model and decodes as one; repeated rows are encoded each; an empty table
gives an empty one; extra columns pass through in ``row``.
"""

from __future__ import annotations

import math
import re
from array import array
from collections import deque
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import sentencepiece_model_pb2 as proto_buffers

from marquee.llm.blocks import by_bytes

MARK = "▁"
PRE_TOKEN = re.compile("▁+[^▁]*|[^▁]+")
#: Pre-tokens whose paths a task keeps between blocks, and pairs whose weights it keeps.
KEPT, KEPT_PAIRS = 500_000, 2_000_000
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_UNKNOWN_PENALTY = 10.0


def _lexicon(ids: dict[str, int]) -> tuple[list[dict[str, int]], list[int], list[tuple[tuple[int, int], ...]]]:
    """States that read text by characters and know every piece that ends there.

    A state stands for the longest end of the text read that begins a piece. Returned are each
    state's moves by character, the state of its next shorter end, to fall back on without a
    move, and the lengths and ids of the pieces that end in it, the longest first.
    """
    moves: list[dict[str, int]] = [{}]
    whole = {}
    for piece, i in ids.items():
        state = 0
        for char in piece:
            if char not in moves[state]:
                moves[state][char] = len(moves)
                moves.append({})
            state = moves[state][char]
        whole[state] = ((len(piece), i),)
    back, ends = [0] * len(moves), [()] * len(moves)
    reached = deque([0])
    while reached:
        state = reached.popleft()
        for char, after in moves[state].items():
            shorter = back[state]
            while shorter and char not in moves[shorter]:
                shorter = back[shorter]
            back[after] = moves[shorter].get(char, 0) if state else 0
            ends[after] = whole.get(after, ()) + ends[back[after]]
            reached.append(after)
    return moves, back, ends


class Transducer:
    """Normaliser, lexicon and byte fallback of one SentencePiece model."""

    def __init__(self, model: bytes):
        spec = proto_buffers.ModelProto()
        spec.ParseFromString(model)
        norm, kind = spec.normalizer_spec, spec.trainer_spec.model_type
        if norm.precompiled_charsmap or norm.remove_extra_whitespaces or kind not in (1, 2):
            raise ValueError("only unigram and BPE models that keep their text unchanged are supported")
        self.prefix = MARK if norm.add_dummy_prefix else ""
        self.merges = kind == 2
        self.scores = {p.piece: p.score for p in spec.pieces if p.type == _NORMAL}
        self.ids = {p.piece: i for i, p in enumerate(spec.pieces) if p.type == _NORMAL}
        self.pieces = [p.piece for p in spec.pieces]
        self.weights = {i: -self.scores[p] for p, i in self.ids.items()}
        self.lexicon = _lexicon(self.ids)
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(spec.pieces) if p.type == _BYTE}
        self.unknown = next(i for i, p in enumerate(spec.pieces) if p.type == _UNKNOWN)
        self.unknown_weight = _UNKNOWN_PENALTY - min(self.scores.values())
        self.splits = not any(re.search("[^▁]▁", p) for p in self.ids)
        self.surface = [
            bytes([int(p.piece[3:5], 16)]) if p.type == _BYTE
            else b"" if p.type == _CONTROL
            else " ⁇ ".encode() if p.type == _UNKNOWN
            else p.piece.replace(MARK, " ").encode()
            for p in spec.pieces
        ]
        self.pairs: dict[tuple[int, int], bool] = {}
        self.paths: dict[str, bytes] = {}
        self.read: tuple[str, list[int], list[int], list[int]] = "", [0], [0], [-1]

    def normalised(self, text: str) -> str:
        return self.prefix + text.replace(" ", MARK) if text else ""

    def _merged(self, text: str) -> list[str]:
        """Join the best-scored neighbours until none join; the leftmost goes first on ties."""
        parts, score = list(text), self.scores.get
        gains = [score(a + b, -math.inf) for a, b in zip(parts, parts[1:])]
        while gains and (best := max(gains)) > -math.inf:
            at = gains.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del gains[at]
            if at:
                gains[at - 1] = score(parts[at - 1] + parts[at], -math.inf)
            if at < len(gains):
                gains[at] = score(parts[at] + parts[at + 1], -math.inf)
        return parts

    def shortest_path(self, text: str) -> list[int]:
        """Ids on the least-weight path that reads normalised ``text``."""
        came, last = self._merge_path(text) if self.merges else self._score_path(text)
        out: list[int] = []
        end = len(text)
        while end:
            start = came[end]
            if last[end] >= 0:
                out.append(last[end])
            elif self.bytes:
                out += [self.bytes[b] for b in reversed(text[start:end].encode())]
            else:
                out.append(self.unknown)
            end = start
        return out[::-1]

    def _ends(self, text: str) -> Iterator[tuple[tuple[int, int], ...]]:
        """The lengths and ids of the pieces that end after each character, the longest first."""
        moves, back, ends = self.lexicon
        state = 0
        for char in text:
            while state and char not in moves[state]:
                state = back[state]
            state = moves[state].get(char, 0)
            yield ends[state]

    def _score_path(self, text: str) -> tuple[list[int], list[int]]:
        """Where the last arc into each position starts, and its piece, from left to right."""
        weight, came, last = [0.0], [0], [-1]
        for end, pieces in enumerate(self._ends(text), 1):
            best, start, piece = math.inf, end - 1, -1
            for length, found in pieces:
                if (total := weight[end - length] + self.weights[found]) < best:
                    best, start, piece = total, end - length, found
            if text[end - 1] not in self.ids and (total := weight[end - 1] + self.unknown_weight) < best:
                best, start, piece = total, end - 1, -1  # the fallback reads this character
            weight.append(best)
            came.append(start)
            last.append(piece)
        return came, last

    def _merge_path(self, text: str) -> tuple[list[int], list[int]]:
        """The same for weights of nothing and infinity.

        Exactly one finite path leads to each position, so the first arc that may follow it is
        the right one. Reading resumes where ``text`` departs from the one read before.
        """
        moves, back, ends = self.lexicon
        before, states, came, last = self.read
        same = 0
        for char, other in zip(text, before):
            if char != other:
                break
            same += 1
        del states[same + 1 :], came[same + 1 :], last[same + 1 :]
        self.read = text, states, came, last
        pairs, state = self.pairs, states[same]
        for end in range(same, len(text)):
            char = text[end]
            while state and char not in moves[state]:
                state = back[state]
            state = moves[state].get(char, 0)
            start, piece = end, -1  # the fallback reads a character without a piece
            for length, found in ends[state]:
                pair = last[end + 1 - length], found
                if pairs[pair] if pair in pairs else self.follows(*pair):
                    start, piece = end + 1 - length, found
                    break
            states.append(state)
            came.append(start)
            last.append(piece)
        return came, last

    def follows(self, left: int, right: int) -> bool:
        """Whether merging the joint text of two pieces yields these two; left may be none (-1)."""
        both = [self.pieces[i] for i in (left, right) if i >= 0]
        known = self.pairs[left, right] = self._merged("".join(both)) == both
        return known

    def encode(self, text: str) -> list[int]:
        text = self.normalised(text)
        parts = PRE_TOKEN.findall(text) if self.splits else [text]
        return [i for p in parts for i in self.shortest_path(p)]

    def decode(self, ids: list[int]) -> str:
        """The inverse transducer: pieces to bytes, without the mark put in front."""
        out = b"".join(map(self.surface.__getitem__, ids))
        if self.prefix and out[:1] == b" ":
            out = out[1:]
        return out.decode("utf-8", "replace")


@lru_cache(maxsize=1)
def _compiled(model: bytes) -> Transducer:
    """One transducer per worker process, with the paths it knows."""
    return Transducer(model)


def _coded(model: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = _compiled(model)
        known = machine.paths
        for batch in by_bytes(batches, "text", 2 << 20):
            values, counts, decoded = [], [], []
            texts = [machine.normalised(text or "") for text in batch.column("text").to_pylist()]
            split = [PRE_TOKEN.findall(text) if machine.splits else [text] for text in texts]
            if len(known) > KEPT:
                known.clear()
            # in order, as neighbours begin alike
            for part in sorted(set(chain.from_iterable(split)).difference(known)):
                known[part] = array("i", machine.shortest_path(part)).tobytes()
            for parts in split:
                ids = b"".join(map(known.__getitem__, parts))
                values.append(ids)
                counts.append(len(ids) // 4)
                decoded.append(machine.decode(np.frombuffer(ids, np.int32).tolist()))
            if len(machine.pairs) > KEPT_PAIRS:
                machine.pairs.clear()
            offsets = np.append(0, np.cumsum(counts)).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(values), np.int32)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), ids, pa.array(counts, pa.int64()), pa.array(decoded, pa.string())],
                ["row", "ids", "n_tokens", "decoded"],
            )

    return run


def encode_and_decode(docs: DataFrame, model: str) -> DataFrame:
    """Each row's other columns in ``row``, its text's ``ids``, ``n_tokens`` and ``decoded`` text.

    ``model`` is the path of a SentencePiece model file.
    """
    with open(model, "rb") as file:
        proto = file.read()
    others = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    rows = docs.select(F.struct(*others).alias("row"), "text")
    schema = T.StructType(
        [rows.schema["row"], T.StructField("ids", T.ArrayType(T.IntegerType())),
         T.StructField("n_tokens", T.LongType()), T.StructField("decoded", T.StringType())]
    )
    return rows.mapInArrow(_coded(proto), schema)
