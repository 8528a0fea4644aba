"""SentencePiece encoding and decoding, with byte offsets from each piece into the original text.

Texts are normalized by :mod:`normalizer`, which tracks each byte's source offset. The sentencepiece
library then only segments the normalized text, and piece lengths are mapped through that alignment
to get their spans. The ids match those the library produces for the original text.
No shuffle is required.
"""

import os
import re
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from clickmill.llm.batches import (
    lengths_to_offsets,
    from_bytes,
    map_slices,
    positions_to_rows,
    to_bytes,
)
from clickmill.llm.frames import PassthroughColumns, sanitize_text
from clickmill.llm.normalizer import SPACE_MARK, Aligned, Normalizer

DEFAULT_MODEL = "piece_bpe_32k.model"

# Each distinct word is segmented once per slice, so larger slices are faster.
_SLICE_BYTES = 1 << 21


def encode_pieces(
    docs: DataFrame,
    model_file: str | None = None,
    add_end: bool = True,
    decode: bool = False,
) -> DataFrame:
    """Tokenize each text, adding piece ``ids`` and UTF-8 byte offsets ``starts`` and ``ends``.

    ``model_file`` only needs to exist on the driver and defaults to ``DEFAULT_MODEL`` in
    ``$TOKENIZER_DIR``. Spans are contiguous and non-overlapping. When one character produces
    several pieces, the last gets its span and the others are empty. The EOS token has an empty
    span and is the only token for a null or empty text. Rows are encoded independently.

    ``decode`` also adds the :func:`decode_pieces` output, without a second Python worker per task.
    """
    passthrough = PassthroughColumns(docs, "text")
    model = _read_model(model_file)
    encoder = _build_encoder(model)
    if add_end and encoder.segmenter.eos_id() < 0:
        raise ValueError("The model has no end id")
    output_types = dict.fromkeys(["ids", "starts", "ends"], "ARRAY<INT>")
    decoder = None
    if decode:
        output_types["decoded"], decoder = "STRING", SentencePieceProcessor(
            model_proto=model
        )

    def encode(batch: pa.RecordBatch) -> list:
        columns = encoder.encode(batch["whole"], add_end)
        return [*columns, _decode(decoder, columns[0])] if decode else columns

    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in output_types.items()
    )
    texts = passthrough.rows.withColumn("whole", sanitize_text())
    encoded = map_slices(
        texts, encode, schema, keep=passthrough.rows.columns, size=_SLICE_BYTES
    )
    return passthrough.restore(encoded, *output_types)


def decode_pieces(df: DataFrame, model_file: str | None = None) -> DataFrame:
    """Decode ``ids`` into ``decoded``. Null ids are skipped; a null list gives an empty string."""
    passthrough = PassthroughColumns(df, "ids")
    decoder = SentencePieceProcessor(model_proto=_read_model(model_file))
    decoded = map_slices(
        passthrough.rows,
        lambda batch: [_decode(decoder, batch["ids"])],
        "decoded STRING",
        by="ids",
        keep=passthrough.rows.columns,
    )
    return passthrough.restore(decoded, "decoded")


def _decode(decoder: SentencePieceProcessor, id_lists: pa.Array) -> list[str]:
    non_null_ids = (
        ids.values.drop_null().to_numpy() if ids.is_valid else [] for ids in id_lists
    )
    return [decoder.decode(ids) if len(ids) else "" for ids in non_null_ids]


def _read_model(model_file: str | None) -> bytes:
    return Path(
        model_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    ).read_bytes()


@dataclass(frozen=True)
class _Encoder:
    """Encodes texts using a normalizer, a segmentation-only processor and piece byte lengths.

    ``by_word`` means no piece crosses a word boundary, so words can be segmented independently.
    """

    normalizer: Normalizer
    segmenter: SentencePieceProcessor
    widths: np.ndarray
    by_word: bool

    def encode(self, texts: pa.Array, add_end: bool) -> list[pa.Array]:
        """Return the piece ids, start offsets and end offsets for each text."""
        normalized = self.normalizer.normalize(texts)
        words = from_bytes(
            normalized.data, self._word_bounds(normalized)
        ).dictionary_encode()
        segmented = self._segment(words.dictionary)
        ids, widths = (
            lists.take(words.indices).flatten().to_numpy() for lists in segmented
        )
        piece_offsets = lengths_to_offsets(widths)
        offsets = np.searchsorted(piece_offsets, normalized.bounds)
        text_starts = to_bytes(texts)[1][:-1].astype(np.int32)
        starts = normalized.sources[piece_offsets[:-1]] - np.repeat(
            text_starts, np.diff(offsets)
        )

        # Append EOS to each text so that every piece ends where the next one starts.
        ids = np.insert(ids, offsets[1:], self.segmenter.eos_id())
        starts = np.insert(starts, offsets[1:], normalized.ends - text_starts)
        eos_idx = offsets[1:] + np.arange(len(texts))
        ends = np.roll(starts, -1)
        ends[eos_idx] = starts[eos_idx]
        columns = [ids, starts, ends]
        if add_end:
            offsets = np.append(0, eos_idx + 1)
        else:
            columns = [np.delete(column, eos_idx) for column in columns]
        return [pa.ListArray.from_arrays(offsets, column) for column in columns]

    def _word_bounds(self, text: Aligned) -> np.ndarray:
        """Return offsets no piece crosses: between texts and, if ``by_word``, before space runs."""
        data, mark = text.data, SPACE_MARK.encode()
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.by_word:
            is_mark = (
                (data[:-2] == mark[0]) & (data[1:-1] == mark[1]) & (data[2:] == mark[2])
            )
            mark_offsets = np.flatnonzero(is_mark)
            is_boundary[mark_offsets[np.diff(mark_offsets, prepend=0) > len(mark)]] = (
                True
            )
        is_boundary[text.bounds] = True
        return np.flatnonzero(is_boundary)

    def _segment(self, words: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Return each word's piece ids and byte lengths. Unknown pieces have variable length."""
        strings = words.to_numpy(zero_copy_only=False).tolist()
        ids = pa.array(
            self.segmenter.encode(strings, num_threads=1), pa.list_(pa.int32())
        )
        flat_ids = ids.values.to_numpy()
        offsets = ids.offsets.to_numpy()
        widths = self.widths[flat_ids]
        for i in np.unique(
            positions_to_rows(
                offsets, np.flatnonzero(flat_ids == self.segmenter.unk_id())
            )
        ):
            pieces = self.segmenter.encode_as_pieces(strings[i].decode())
            widths[offsets[i] : offsets[i + 1]] = [
                len(piece.encode()) for piece in pieces
            ]
        return ids, pa.ListArray.from_arrays(offsets, widths)


def _build_encoder(model_bytes: bytes) -> _Encoder:
    model = ModelProto.FromString(model_bytes)
    spec = model.normalizer_spec
    pieces = model.pieces
    types = ModelProto.SentencePiece
    if model.trainer_spec.treat_whitespace_as_suffix or not spec.escape_whitespaces:
        raise ValueError(
            "Only models that mark spaces at the start of pieces are supported"
        )
    if spec.precompiled_charsmap and any(
        piece.type == types.USER_DEFINED for piece in pieces
    ):
        raise ValueError(
            "User-defined pieces are not supported together with a character map"
        )
    normalizer = Normalizer(
        spec.precompiled_charsmap, spec.add_dummy_prefix, spec.remove_extra_whitespaces
    )
    spec.precompiled_charsmap = b""
    spec.add_dummy_prefix = spec.remove_extra_whitespaces = False
    segmenter = SentencePieceProcessor(model_proto=model.SerializeToString())

    widths = [
        1 if piece.type == types.BYTE else len(piece.piece.encode()) for piece in pieces
    ]
    spans_words = any(
        re.search(f"[^{SPACE_MARK}]{SPACE_MARK}", piece.piece) for piece in pieces
    )
    by_word = model.trainer_spec.model_type == TrainerSpec.BPE and not spans_words
    return _Encoder(normalizer, segmenter, np.array(widths, np.int32), by_word)
