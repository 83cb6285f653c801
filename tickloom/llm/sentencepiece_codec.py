"""SentencePiece BPE encoding via backtracking, and decoding.

A sequence of pieces matches the BPE output if and only if every adjacent pair is compatible, meaning
that re-encoding the pair on its own yields the same two pieces. The encoder therefore scans left to
right, tries the longest piece first, falls back to shorter ones when a pair is incompatible, and
records dead-end positions in a bitfield. It produces the same ids as the sentencepiece library,
which is used only to read the model file.
"""

from __future__ import annotations

import re
from itertools import groupby

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.frames import (
    Columns,
    WorkerCache,
    add_columns,
    to_list_array,
    text_bytes,
)
from tickloom.llm.texts import TextBuffer, to_binary_array
from tickloom.llm.word_cache import ID_TYPE, WordCache

# SentencePiece's whitespace marker, and the text that the unknown piece decodes to.
SPACE_MARKER = "▁"
UNKNOWN_TEXT = " ⁇ "

_INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcff]")
_MAX_PAIRS = 300_000


def read_vocabulary(model_path: str) -> list[tuple[str, str, float]]:
    """Return (kind, text, score) for each token id. Requires a BPE model with byte fallback and no normalization."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    kind_predicates = {
        "byte": model.is_byte,
        "control": model.is_control,
        "unknown": model.is_unknown,
        "unused": model.is_unused,
    }
    vocabulary = [
        (
            next(
                (
                    kind
                    for kind, predicate in kind_predicates.items()
                    if predicate(token_id)
                ),
                "normal",
            ),
            model.id_to_piece(token_id).replace(SPACE_MARKER, " "),
            model.get_score(token_id),
        )
        for token_id in range(model.get_piece_size())
    ]
    probe = "  The ﬁrst\tＡ misunderstanding  \n"
    if (
        model.normalize(probe) != f" {probe}".replace(" ", SPACE_MARKER)
        or sum(kind == "byte" for kind, _, _ in vocabulary) != 256
        or any(kind == "unused" for kind, _, _ in vocabulary)
        or any(score != round(score) for _, _, score in vocabulary)
    ):
        raise ValueError(
            f"{model_path} is not a merge-type model with byte fallback that leaves text as it is"
        )
    return vocabulary


def _decode_utf8_lossy(data: bytes) -> str:
    """Decode UTF-8, emitting one replacement character per invalid byte."""
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _INVALID_BYTE_PATTERN.sub("�", data.decode(errors="surrogateescape"))


def _pack_ids(*ids: int) -> bytes:
    return np.array(ids, ID_TYPE).tobytes()


class Encoder:
    def __init__(self, vocabulary: list[tuple[str, str, float]]):
        self._scores = {
            text: score for kind, text, score in vocabulary if kind == "normal"
        }
        self._ids = {
            text: _pack_ids(token_id)
            for token_id, (kind, text, _) in enumerate(vocabulary)
            if kind == "normal"
        }
        self._byte_ids = {
            int(text[1:-1], 16): _pack_ids(token_id)
            for token_id, (kind, text, _) in enumerate(vocabulary)
            if kind == "byte"
        }
        self._alphabet = set("".join(self._scores))
        self._ids |= {
            char: self._spelt_out(char) for char in self._alphabet - self._ids.keys()
        }
        pieces = {piece for piece in self._ids if self._merge(piece) == [piece]}
        self._shorter = {
            piece: next(
                (
                    piece[:size]
                    for size in range(len(piece) - 1, 0, -1)
                    if piece[:size] in pieces
                ),
                None,
            )
            for piece in pieces
        }
        # Match on reversed text so that pieces with the same start position are reported together, longest first.
        self._matcher = ahocorasick.Automaton()
        for piece in pieces:
            self._matcher.add_word(piece[::-1], piece)
        self._matcher.make_automaton()
        self._compatible: dict[tuple[str, str], bool] = {}
        self._cache = WordCache()
        # Lookup table of byte pairs that can be adjacent within a piece or character, indexed as [second, first].
        self._joined = np.zeros((256, 256), bool)
        self._joined[0x80:0xC0] = True
        for piece_bytes in map(str.encode, self._scores):
            self._joined[list(piece_bytes[1:]), list(piece_bytes[:-1])] = True

    def encode(self, column: pa.Array) -> pa.Array:
        """Encode each text to token ids, splitting it into words where no piece can span and caching each word."""
        try:
            valid_utf8 = column.cast(pa.string())
        except pa.ArrowInvalid:
            valid_utf8 = pa.array(
                map(_decode_utf8_lossy, column.to_pylist()), pa.string()
            )
        normalized = pc.replace_substring(valid_utf8, SPACE_MARKER, " ")
        texts = TextBuffer(
            pc.if_else(
                pc.equal(normalized, ""),
                normalized,
                pc.binary_join_element_wise("", normalized, " "),
            )
        )
        is_word_start = np.ones(len(texts.data) + 1, bool)
        is_word_start[1:] = ~self._joined.reshape(-1)[texts.octets.astype(np.uint16)]
        is_word_start[texts.bounds] = True
        starts = np.flatnonzero(is_word_start[:-1])
        words = to_binary_array(texts.data, np.append(starts, len(texts.data)))
        packed_ids = TextBuffer(
            self._cache.texts(
                words, np.searchsorted(starts, texts.bounds), self._encode_word
            )
        )
        return to_list_array(
            packed_ids.data.view("<i4"), packed_ids.bounds // ID_TYPE.itemsize
        )

    def _encode_word(self, data: bytes) -> bytes:
        word = data.decode()
        if self._alphabet.issuperset(word):
            return self._backtrack(word)
        runs = groupby(word, self._alphabet.__contains__)
        return b"".join(
            (self._backtrack if in_alphabet else self._spelt_out)("".join(run))
            for in_alphabet, run in runs
        )

    def _spelt_out(self, text: str) -> bytes:
        return b"".join(self._byte_ids[byte] for byte in text.encode())

    def _backtrack(self, word: str) -> bytes:
        last_index = len(word) - 1
        longest_match = dict(reversed(list(self._matcher.iter(word[::-1]))))
        dead_ends = bytearray(len(word) // 8 + 1)
        pair_cache = self._compatible
        next_prefix = self._shorter
        tokens = []
        position = 0
        piece = longest_match[last_index]
        while True:
            end = position + len(piece)
            is_valid = not dead_ends[end >> 3] >> (end & 7) & 1
            if (
                is_valid
                and tokens
                and (is_valid := pair_cache.get((tokens[-1], piece))) is None
            ):
                is_valid = self._check_pair(tokens[-1], piece)
            if is_valid:
                tokens.append(piece)
                if end > last_index:
                    return b"".join(map(self._ids.__getitem__, tokens))
                position = end
                piece = longest_match[last_index - end]
                continue
            while (piece := next_prefix[piece]) is None:
                dead_ends[position >> 3] |= 1 << (position & 7)
                piece = tokens.pop()
                position -= len(piece)

    def _check_pair(self, left: str, right: str) -> bool:
        if len(self._compatible) >= _MAX_PAIRS:
            self._compatible.clear()
        is_compatible = self._compatible[left, right] = self._merge(left + right) == [
            left,
            right,
        ]
        return is_compatible

    def _merge(self, text: str) -> list[str]:
        """Run naive BPE, merging the highest-scoring pair first (leftmost on ties). Meant for one or two pieces."""
        parts, neg_inf = list(text), float("-inf")
        while len(parts) > 1:
            scores = [
                self._scores.get(left + right, neg_inf)
                for left, right in zip(parts, parts[1:])
            ]
            if (best_score := max(scores)) == neg_inf:
                break
            idx = scores.index(best_score)
            parts[idx : idx + 2] = [parts[idx] + parts[idx + 1]]
        return parts


class Decoder:
    def __init__(self, vocabulary: list[tuple[str, str, float]]):
        surfaces = [self._surface(kind, text) for kind, text, _ in vocabulary]
        self._kinds = np.array([kind for kind, _, _ in vocabulary])
        self._is_control = self._kinds == "control"
        # The second half of the table is for a text's first piece, and omits the leading space added by encoding.
        stripped_surfaces = [
            text.removeprefix(b" ") if kind == "normal" else text
            for kind, text in zip(self._kinds, surfaces)
        ]
        self._surfaces = pa.array(surfaces + stripped_surfaces, pa.large_binary())

    @staticmethod
    def _surface(kind: str, text: str) -> bytes:
        if kind == "byte":
            return bytes([int(text[1:-1], 16)])
        return {"control": "", "unknown": UNKNOWN_TEXT}.get(kind, text).encode()

    def decode(self, column: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = column.flatten().to_numpy()
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(self._kinds):
            raise ValueError("an id lies outside the vocabulary")
        bounds = column.offsets.to_numpy() - column.offsets[0].as_py()
        non_control_idx = np.append(np.flatnonzero(~self._is_control[ids]), len(ids))
        first_piece_idx = non_control_idx[np.searchsorted(non_control_idx, bounds[:-1])]
        surface_idx = ids.copy()
        surface_idx[first_piece_idx[first_piece_idx < bounds[1:]]] += len(self._kinds)
        pieces = TextBuffer(self._surfaces.take(surface_idx))
        joined = to_binary_array(pieces.data, pieces.bounds[bounds])
        if len(non_control_idx) > len(ids):
            try:
                return joined.cast(pa.string())
            except pa.ArrowInvalid:
                pass
        # Byte pieces form a character only when directly adjacent, so split at control pieces before decoding.
        split_points = np.union1d(bounds, np.flatnonzero(self._is_control[ids]))
        segments = pa.array(
            map(
                _decode_utf8_lossy,
                to_binary_array(pieces.data, pieces.bounds[split_points]).to_pylist(),
            ),
            pa.string(),
        )
        return pc.binary_join(
            to_list_array(segments, np.searchsorted(split_points, bounds)), ""
        )


class SentencePieceCodec:
    """Encodes and decodes columns with the model at ``model_path``, which only the driver needs to access.

    Each row is processed independently and in full, so duplicate rows and null document ids are preserved.
    Null or empty text encodes to an empty list, and a null or empty id list decodes to an empty string. Empty
    input yields an empty DataFrame. Output columns overwrite input columns of the same name; all others pass through.
    """

    def __init__(self, spark: SparkSession, model_path: str):
        self._coders = WorkerCache(
            spark,
            read_vocabulary(model_path),
            lambda vocabulary: (Encoder(vocabulary), Decoder(vocabulary)),
        )

    def encode(self, docs: DataFrame) -> DataFrame:
        """Tokenize ``text`` into an ``ids`` column, without BOS or EOS tokens."""
        codec_cache = self._coders
        return add_columns(
            docs,
            [text_bytes()],
            "ids array<int>",
            lambda batch: {"ids": codec_cache.get()[0].encode(batch["text"])},
        )

    def decode(self, df: DataFrame) -> DataFrame:
        """Decode ``ids`` into a ``decoded`` column. Null ids are skipped; out-of-vocabulary ids raise an error."""
        codec_cache = self._coders
        ids = F.coalesce(
            F.array_compact(F.col("ids").cast("array<int>")),
            F.array().cast("array<int>"),
        ).alias("ids")
        return add_columns(
            df,
            [ids],
            "decoded string",
            lambda batch: {"decoded": codec_cache.get()[1].decode(batch["ids"])},
        )

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Add ``ids`` and ``decoded`` in a single pass, to inspect how a model tokenizes a corpus."""
        codec_cache = self._coders

        def encode_and_decode(batch: pa.RecordBatch) -> Columns:
            encoder, decoder = codec_cache.get()
            ids = encoder.encode(batch["text"])
            return {"ids": ids, "decoded": decoder.decode(ids)}

        return add_columns(
            docs, [text_bytes()], "ids array<int>, decoded string", encode_and_decode
        )
