"""SentencePiece encoding with seeded BPE dropout, and decoding.

The ``sentencepiece`` library only supplies the vocabulary. Its built-in sampling uses a per-process
random generator, so a retried task would produce a different segmentation. Here, segmentation is a
deterministic function of the seed, the document id and the text.
"""

import sys
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from wikisift.llm.arrays import (
    GOLDEN_GAMMA,
    to_list_array,
    flatten_to_bytes,
    lengths_to_offsets,
    offsets_to_segment_ids,
)
from wikisift.llm.batches import map_texts, prepare_workers
from wikisift.llm.corpus import sanitized_text
from wikisift.llm.merge_agenda import TOMBSTONE, MergeTable, merge_words

_SPACE_MARK = "▁"
_WORDS_AT_ONCE = 1 << 16
# A supported model must encode this text exactly as the library does and round-trip it losslessly.
_PROBE_TEXT = " The ﬁrst  unsegmentable Wörter,\tnumbered 2025 \U0001f9ea\n"


class PieceModel:
    """A SentencePiece BPE model with byte fallback and no input normalisation."""

    def __init__(self, model_file: str):
        processor = SentencePieceProcessor(model_file=str(model_file))
        self._prefix = " " if processor.normalize("a") == f"{_SPACE_MARK}a" else ""
        self._unknown = processor.unk_id()
        self._byte_ids = np.full(256, self._unknown)
        vocab: dict[str, int] = {}
        surfaces = [b""] * len(processor)
        for piece_id in range(len(processor)):
            piece = processor.id_to_piece(piece_id).replace(_SPACE_MARK, " ")
            if processor.is_byte(piece_id):
                surfaces[piece_id] = bytes.fromhex(piece[3:5])
                self._byte_ids[surfaces[piece_id][0]] = piece_id
            elif not (
                processor.is_control(piece_id)
                or processor.is_unknown(piece_id)
                or processor.is_unused(piece_id)
            ):
                vocab[piece], surfaces[piece_id] = piece_id, piece.encode()
        self._surfaces = pa.array(surfaces, pa.large_binary())

        self._merges = _merge_table(
            vocab,
            {piece: processor.get_score(piece_id) for piece, piece_id in vocab.items()},
        )
        self._character_ids = np.full(sys.maxunicode + 1, self._unknown, np.int32)
        # Whether two characters may be adjacent in a piece, indexed by their code points' low bytes.
        self._may_join = np.zeros(1 << 16, bool)
        for piece, piece_id in vocab.items():
            if len(piece) == 1:
                self._character_ids[ord(piece)] = piece_id
            for left, right in pairwise(piece):
                self._may_join[(ord(left) & 255) << 8 | ord(right) & 255] = True

        encoded = self.encode(pa.array([_PROBE_TEXT]), np.zeros(1, np.uint64), 0)
        is_lossless = self.decode(encoded)[0].as_py() == _PROBE_TEXT.encode()
        if not is_lossless or encoded.to_pylist() != [processor.encode(_PROBE_TEXT)]:
            raise ValueError(
                f"{model_file} is not a BPE model with byte fallback that keeps text as it is"
            )

    def encode(self, texts: pa.Array, keys: np.ndarray, dropout: float) -> pa.ListArray:
        """Encode each text as piece ids. ``keys`` contains one uint64 dropout key per text."""
        prefixed_texts = [
            self._prefix + text if text else "" for text in texts.to_pylist()
        ]
        offsets = lengths_to_offsets(list(map(len, prefixed_texts)))
        code_points = np.frombuffer("".join(prefixed_texts).encode("utf-32-le"), "<u4")
        word_boundaries = self._word_edges(code_points, offsets)
        base_keys = keys - offsets[:-1].view(np.uint64) * GOLDEN_GAMMA

        ids = [np.empty(0, np.int32)]
        counts = np.zeros(len(texts), np.int64)
        for first_word in range(0, len(word_boundaries) - 1, _WORDS_AT_ONCE):
            boundaries = word_boundaries[first_word : first_word + _WORDS_AT_ONCE + 1]
            start, end = boundaries[0], boundaries[-1]
            row_indices = offsets_to_segment_ids(offsets, start, end)
            # Derive each character's dropout key from its text's key and its position in that text.
            position_keys = (
                base_keys.take(row_indices)
                + np.arange(start, end, dtype=np.uint64) * GOLDEN_GAMMA
            )
            symbols = self._character_ids.take(code_points[start:end]).astype(np.int64)
            merge_words(
                symbols, boundaries - start, position_keys, self._merges, dropout
            )
            piece_ids, positions = self._with_byte_fallback(
                symbols, code_points[start:end]
            )
            ids.append(piece_ids.astype(np.int32))
            counts += np.bincount(row_indices.take(positions), minlength=len(texts))
        return to_list_array(lengths_to_offsets(counts), np.concatenate(ids))

    def _word_edges(self, code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return boundaries that merges cannot cross: between texts, or characters never adjacent in a piece."""
        low_bytes = code_points.astype(np.uint8).astype(np.uint16)
        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = ~self._may_join[low_bytes[:-1] << 8 | low_bytes[1:]]
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _with_byte_fallback(
        self, symbols: np.ndarray, code_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and positions left after merging, expanding unknown characters to byte pieces."""
        positions = np.flatnonzero(symbols != TOMBSTONE)
        ids = symbols.take(positions)
        if len(unknown_indices := np.flatnonzero(ids == self._unknown)):
            utf8_bytes = [
                chr(code_point).encode()
                for code_point in code_points[positions[unknown_indices]].tolist()
            ]
            counts = np.ones(len(ids), np.int64)
            counts[unknown_indices] = list(map(len, utf8_bytes))
            ids, positions = np.repeat(ids, counts), np.repeat(positions, counts)
            ids[ids == self._unknown] = self._byte_ids[
                np.frombuffer(b"".join(utf8_bytes), np.uint8)
            ]
        return ids, positions

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of piece ids to UTF-8 bytes."""
        data, piece_offsets = flatten_to_bytes(self._surfaces.take(ids.flatten()))
        offsets = piece_offsets[
            lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        ].tolist()
        text = data.tobytes()
        prefix = self._prefix.encode()
        texts = [
            text[start:end].removeprefix(prefix) for start, end in pairwise(offsets)
        ]
        return pa.array(
            texts, pa.binary(), mask=ids.is_null().to_numpy(zero_copy_only=False)
        )


def _merge_table(vocab: dict[str, int], scores: dict[str, float]) -> MergeTable:
    """Build a merge rule for every pair of pieces that concatenates to a third, ranked by descending score."""
    ranks = {
        score: rank
        for rank, score in enumerate(sorted(set(scores.values()), reverse=True))
    }
    merges = [
        (vocab[piece[:split]], vocab[piece[split:]], piece_id, ranks[scores[piece]])
        for piece, piece_id in vocab.items()
        for split in range(1, len(piece))
        if piece[:split] in vocab and piece[split:] in vocab
    ]
    return MergeTable(merges)


def with_pieces(
    documents: DataFrame, model: PieceModel, dropout: float = 0.1, seed: int = 0
) -> DataFrame:
    """Add ``piece_ids``, their count ``n_pieces``, and ``lossless`` (whether they decode back to the text).

    Each candidate merge is skipped with probability ``dropout``. Segmentation varies with ``seed``
    and ``doc_id``, and is identical for duplicate rows. With a dropout of 0, the ids match the
    ``sentencepiece`` library, except that a literal U+2581 is encoded as byte pieces so that it does
    not decode to a space.

    Null and empty texts produce no pieces, and a null id is treated like any other id. Empty input
    returns an empty DataFrame. Input columns are preserved unless they share a name with an output
    column.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout must lie between 0 and 1")
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def encode(chunk: pa.RecordBatch) -> list[pa.Array]:
        ids = broadcast_model.value.encode(
            chunk["text"], chunk["key"].to_numpy().view(np.uint64), dropout
        )
        return [
            ids,
            ids.value_lengths(),
            pc.equal(
                broadcast_model.value.decode(ids), chunk["text"].cast(pa.binary())
            ),
        ]

    dropout_key = F.xxhash64(
        F.lit(seed).cast("bigint"), F.col("doc_id").cast("bigint"), sanitized_text()
    )
    return map_texts(
        documents,
        encode,
        "piece_ids array<int>, n_pieces bigint, lossless boolean",
        key=dropout_key,
    )


def with_decoded_text(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``piece_ids`` into a ``text`` column. A null list decodes to null.

    Control ids and null ids are skipped, invalid UTF-8 is replaced with U+FFFD, and an
    out-of-vocabulary id fails the job.
    """
    prepare_workers(df.sparkSession)
    broadcast_model = df.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        return broadcast_model.value.decode(ids)

    return df.withColumn("text", F.make_valid_utf8(decode("piece_ids").cast("string")))
