"""Compile a SentencePiece model into finite-state transducers that normalise, encode and decode."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceNormalizer, sentencepiece_model_pb2

from regulars.llm.batches import TokenizedTexts, chunk_slices
from regulars.llm.word_table import WordTokenCache

SPACE = "▁"
# Piece types and model types in a SentencePiece file.
NORMAL = 1
UNKNOWN = 2
CONTROL = 3
USER_DEFINED = 4
UNUSED = 5
BYTE = 6
UNIGRAM, BPE = 1, 2
# An unknown character scores this much below the lowest-scoring piece of a unigram model.
_UNKNOWN_PENALTY = 10.0
# A user-defined piece of a unigram model scores this much for each byte after its first.
_USER_DEFINED_BONUS = 0.1
_CACHE_SIZE = 1 << 18
_SHARED_SYMBOLS = 32
# Chunk size for composing long inputs and concatenating long outputs.
_CHUNK_SIZE = 1 << 14


def parse_model(model_bytes: bytes) -> sentencepiece_model_pb2.ModelProto:
    """Parse a ``.model`` file's contents. Raise ``ValueError`` if it uses unsupported features."""
    model = sentencepiece_model_pb2.ModelProto.FromString(model_bytes)
    trainer_spec = model.trainer_spec
    if trainer_spec.model_type not in (UNIGRAM, BPE):
        raise ValueError("only unigram and BPE models are supported")
    if _get_pieces_by_type(model, UNUSED) or any(
        " " in piece for piece in _get_pieces_by_type(model, USER_DEFINED)
    ):
        raise ValueError(
            "unused pieces, and user-defined ones with spaces, are not supported"
        )
    if (
        trainer_spec.treat_whitespace_as_suffix
        or model.denormalizer_spec.precompiled_charsmap
    ):
        raise ValueError(
            "spaces as suffixes and denormalisation rules are not supported"
        )
    return model


def _get_pieces_by_type(
    model: sentencepiece_model_pb2.ModelProto, piece_type: int
) -> list[str]:
    return [piece.piece for piece in model.pieces if piece.type == piece_type]


class Normaliser:
    """A transducer that applies longest-match rewrite rules, then the model's whitespace handling.

    It is deterministic and unweighted, so composing it with a text yields a single string. A
    user-defined piece becomes an identity rule and overrides any rules that start with it.
    """

    def __init__(self, model_bytes: bytes) -> None:
        model = parse_model(model_bytes)
        self._spec = model.normalizer_spec
        self._rules = {}
        if self._spec.precompiled_charsmap:
            user_defined = tuple(_get_pieces_by_type(model, USER_DEFINED))
            rules = SentencePieceNormalizer(model_proto=model_bytes).decompile()
            self._rules = {
                source: target
                for source, target in rules
                if not source.startswith(user_defined)
            }
            self._rules |= {piece: piece for piece in user_defined}
        self._states = {
            rule[:end] for rule in self._rules for end in range(1, len(rule) + 1)
        }

    def __call__(self, text: str) -> str:
        if not text:
            return ""
        if self._rules:
            text = self._rewrite(text)
        if self._spec.remove_extra_whitespaces:
            text = " ".join(filter(None, text.split(" ")))
        space = SPACE if self._spec.escape_whitespaces else " "
        text = space * self._spec.add_dummy_prefix + text.replace(" ", space)
        return text.rstrip(space) if self._spec.remove_extra_whitespaces else text

    def _rewrite(self, text: str) -> str:
        outputs, start = [], 0
        while start < len(text):
            output = text[start]
            next_start = start + 1
            end = start + 1
            while end <= len(text) and (state := text[start:end]) in self._states:
                if state in self._rules:
                    output, next_start = self._rules[state], end
                end += 1
            outputs.append(output)
            start = next_start
        return "".join(outputs)


class Encoder:
    """A weighted transducer from text to piece ids, composed lazily with each input.

    The lexicon state is the longest suffix of the consumed input that is a prefix of a piece. Each
    symbol has an arc for every piece that ends there, which emits that piece's id. A character not
    in the vocabulary has a fallback arc, which emits its bytes or the unknown id. Weights use the
    tropical semiring: they are summed along a path, and the minimum-cost path is selected.

    A unigram piece's weight is its negative log probability. BPE scores are merge ranks and cannot
    be expressed as additive weights. However, a segmentation matches BPE if and only if applying
    BPE to each adjacent pair's concatenation reproduces that pair. A BPE state therefore also
    tracks the last piece emitted, and an arc has weight 0 if it satisfies this constraint and
    infinity otherwise, leaving exactly one finite path.

    In unigram models, user-defined pieces are arcs with negative weights. BPE never merges them,
    so each leftmost-longest match is emitted directly and the segments in between are composed.
    """

    def __init__(self, model_bytes: bytes) -> None:
        model = parse_model(model_bytes)
        self._normalise = Normaliser(model_bytes)
        self._scores = {
            piece.piece: piece.score for piece in model.pieces if piece.type == NORMAL
        }
        self._ids = {piece.piece: index for index, piece in enumerate(model.pieces)}
        self._unknown = next(
            i for i, piece in enumerate(model.pieces) if piece.type == UNKNOWN
        )
        self._unknown_score = min(self._scores.values()) - _UNKNOWN_PENALTY
        self._byte_fallback = model.trainer_spec.byte_fallback
        self._merges = model.trainer_spec.model_type == BPE
        user_defined = sorted(
            _get_pieces_by_type(model, USER_DEFINED), key=len, reverse=True
        )
        self._scores |= {
            piece: _USER_DEFINED_BONUS * (len(piece.encode()) - 1)
            for piece in user_defined
        }
        self._unmerged = None
        if user_defined and self._merges:
            self._unmerged = re.compile(f"({'|'.join(map(re.escape, user_defined))})")
        self._states = {
            piece[:end] for piece in self._scores for end in range(len(piece))
        }
        self._longest = max(map(len, self._scores))
        self._read = lru_cache(_CACHE_SIZE)(self._arcs)
        self._may_follow = lru_cache(_CACHE_SIZE)(self._keeps_rule)

        # If no piece spans a word boundary, all paths converge between words.
        # Each word's shortest path can then be computed independently and cached.
        has_multiword_pieces = any(
            SPACE in piece.lstrip(SPACE) for piece in self._scores
        )
        escapes_spaces = (
            model.normalizer_spec.escape_whitespaces and SPACE in self._scores
        )
        self._by_word = escapes_spaces and not has_multiword_pieces
        self._known = WordTokenCache(self._encode_each)

    def encode(self, texts: pa.Array) -> Iterator[pa.Array]:
        """Yield batches of token id lists, one list per text."""
        chunks = (
            map(self._normalise, texts[rows].to_pylist())
            for rows in chunk_slices(len(texts))
        )
        if not self._by_word:
            return (self._encode_each(pa.array(chunk)) for chunk in chunks)
        return self._known.ids(TokenizedTexts.of_lists(map(_split_words, chunks)))

    def shortest_paths(self, inputs: Iterable[str]) -> Iterator[list[int]]:
        """Yield the ids on the minimum-cost (Viterbi) path for each of the normalised ``inputs``.

        The lattice has one column per symbol, holding the lexicon state and the best path's cost
        and last arc. Columns are reused for a prefix shared with the previous input. For long
        inputs, ids are flushed and columns freed up to the point where all paths converge.
        """
        get_arcs = self._read
        is_valid_pair = self._may_follow
        initial_column = "", 0.0, "", []
        columns, prefix = [initial_column], ""
        for symbols in inputs:
            while not symbols.startswith(prefix):
                prefix = prefix[:-1]
            del columns[len(prefix) + 1 :]
            remaining = symbols[len(prefix) :]
            prefix = symbols[:_SHARED_SYMBOLS]
            columns[0], ids, flush_threshold = initial_column, [], _CHUNK_SIZE
            for symbol in remaining:
                state, arcs = get_arcs(columns[-1][0], symbol)
                best_cost = math.inf
                for piece, weight, output in arcs:
                    _, prev_cost, prev_piece, _ = columns[-len(piece)]
                    if prev_cost + weight < best_cost and is_valid_pair(
                        prev_piece, piece
                    ):
                        best_cost = prev_cost + weight
                        column = state, best_cost, piece, output
                columns.append(column)
                if len(columns) > flush_threshold:
                    convergence_index = self._meeting_point(columns)
                    ids = self._written(ids, columns, convergence_index)
                    del columns[:convergence_index]
                    flush_threshold = len(columns) + _CHUNK_SIZE
                    prefix = ""
            yield self._written(ids, columns, len(columns) - 1)

    def _meeting_point(self, columns: list[tuple]) -> int:
        """Return the index of the last column shared by all paths that can still be extended."""
        ends = set(range(len(columns))[-self._longest :])
        while len(ends) > 1:
            last = max(ends)
            ends = ends - {last} | {last - len(columns[last][2])}
        return ends.pop()

    def _written(self, ids: list[int], columns: list[tuple], end: int) -> list[int]:
        """Backtrack from column ``end`` and return ``ids`` extended with the best path's output."""
        path_ids = []
        while end:
            _, _, piece, output = columns[end]
            # Consecutive unknown characters emit a single id.
            path_ids += output or [self._unknown] * (path_ids[-1:] != [self._unknown])
            end -= len(piece)
        if ids and ids[-1:] == path_ids[-1:] == [self._unknown]:
            path_ids.pop()
        path_ids.reverse()
        ids += path_ids
        return ids

    def _arcs(
        self, state: str, symbol: str
    ) -> tuple[str, list[tuple[str, float, list[int]]]]:
        """Return the next state and the (piece, weight, reversed ids) arcs, longest piece first."""
        suffixes = [state[start:] + symbol for start in range(len(state) + 1)]
        arcs = [
            (suffix, self._scores[suffix], [self._ids[suffix]])
            for suffix in suffixes
            if suffix in self._scores
        ]
        if symbol not in self._scores:
            fallback_bytes = symbol.encode()[::-1] if self._byte_fallback else b""
            arcs.append(
                (
                    symbol,
                    self._unknown_score,
                    [self._ids[f"<0x{b:02X}>"] for b in fallback_bytes],
                )
            )
        weighted_arcs = [
            (piece, 0.0 if self._merges else -score, ids) for piece, score, ids in arcs
        ]
        return next(filter(self._states.__contains__, suffixes), ""), weighted_arcs

    def _keeps_rule(self, left: str, right: str) -> bool:
        """Check whether BPE on ``left + right`` reproduces both pieces. Always true for unigram."""
        if not self._merges:
            return True
        parts = list(left + right)
        while scores := [
            self._scores.get(a + b, -math.inf) for a, b in pairwise(parts)
        ]:
            best = scores.index(max(scores))
            if scores[best] == -math.inf:
                break
            parts[best : best + 2] = [parts[best] + parts[best + 1]]
        return parts == ([left, right] if left else [right])

    def _paths_around_unmerged(self, inputs: Iterable[str]) -> Iterator[list[int]]:
        for parts in map(self._unmerged.split, inputs):
            ids, *encoded_segments = self.shortest_paths(parts[::2])
            for piece, segment_ids in zip(parts[1::2], encoded_segments, strict=True):
                ids += [self._ids[piece], *segment_ids]
            yield ids

    def _encode_each(self, inputs: pa.Array) -> pa.Array:
        # Release the memory Arrow pooled while preparing the inputs; the search cannot reuse it.
        pa.default_memory_pool().release_unused()
        search = self._paths_around_unmerged if self._unmerged else self.shortest_paths
        batches = (
            list(search(inputs[rows].to_pylist())) for rows in chunk_slices(len(inputs))
        )
        return pa.concat_arrays(
            [pa.array(batch, pa.list_(pa.int32())) for batch in batches]
        )


def _split_words(normalised: Iterable[str]) -> pa.Array:
    """Split before each run of escaped spaces, delimiting with plain spaces (absent from input)."""
    delimited = [
        text.replace(SPACE, f" {SPACE}").replace(f"{SPACE} ", SPACE)
        for text in normalised
    ]
    words = pc.split_pattern(pa.array(delimited), " ")
    # Dictionary-encode to save memory, since a whole batch is buffered before tokenisation.
    return pa.ListArray.from_arrays(words.offsets, words.values.dictionary_encode())


class Decoder:
    """The deterministic inverse of the lexicon, mapping each id to its bytes."""

    def __init__(self, model_bytes: bytes) -> None:
        model = parse_model(model_bytes)
        self._spec = model.normalizer_spec
        decoders = {
            NORMAL: lambda piece: piece.replace(SPACE, " ").encode(),
            BYTE: lambda piece: bytes.fromhex(piece[3:5]),
            UNKNOWN: lambda _: model.trainer_spec.unk_surface.encode(),
            CONTROL: lambda _: b"",
        }
        decoders[USER_DEFINED] = decoders[NORMAL]
        self._bytes = np.array(
            [decoders[piece.type](piece.piece) for piece in model.pieces], object
        )
        self._opens_word = [piece.piece.startswith(SPACE) for piece in model.pieces]
        self._unknown = next(
            i for i, piece in enumerate(model.pieces) if piece.type == UNKNOWN
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        return pa.array(
            [self._text(ids.values.fill_null(-1).to_numpy()) for ids in id_lists]
        )

    def _text(self, ids: np.ndarray) -> str:
        ids = np.where((ids >= 0) & (ids < len(self._bytes)), ids, self._unknown)
        parts = self._bytes[ids].tolist()
        trim_whitespace = self._spec.remove_extra_whitespaces
        if self._spec.add_dummy_prefix or trim_whitespace:
            for index in (index for index, part in enumerate(parts) if part):
                parts[index] = parts[index][self._opens_word[ids[index]] :]
                if parts[index] or not trim_whitespace:
                    break
        starts = range(0, len(parts), _CHUNK_SIZE)
        content = b"".join(
            [b"".join(parts[start : start + _CHUNK_SIZE]) for start in starts]
        )
        try:
            return content.decode()
        except UnicodeDecodeError:
            return re.sub(
                r"[\udc80-\udcff]", "�", content.decode(errors="surrogateescape")
            )
