"""SentencePiece encoding and decoding, producing the same ids as the reference library.

Both run in a single pass with no shuffle. The model is a few megabytes and is broadcast with the
task.
"""

import os
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from skyledger.llm.batches import (
    Columns,
    from_bytes,
    map_batches,
    lengths_to_offsets,
    chunk_slices,
    to_bytes,
)
from skyledger.llm.piece_lattice import Lattice
from skyledger.llm.piece_model import SPACE_MARK, PieceModel

MODEL_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_MODEL = "piece_bpe_32k.model"

_BYTES_PER_LATTICE = 2**18


def load_model(path: str | None = None) -> PieceModel:
    """Load a local ``.model`` file, defaulting to ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``."""
    if path is None and MODEL_DIR_ENV_VAR not in os.environ:
        raise ValueError(f"Name a model file, or set {MODEL_DIR_ENV_VAR}")
    with open(
        path or os.path.join(os.environ[MODEL_DIR_ENV_VAR], DEFAULT_MODEL), "rb"
    ) as file:
        return PieceModel.from_bytes(file.read())


def encode(docs_df: DataFrame, model: PieceModel) -> DataFrame:
    """Encode each document's full text, without BOS or EOS tokens, and check the round trip.

    Returns one row per input row with ``doc_id``, ``piece_ids``, ``n_pieces`` and ``round_trip``,
    which is true if decoding reproduces the text. With byte fallback it always does, unless the
    text contains U+2581, which SentencePiece treats as a space.

    Null or empty text produces no pieces. Control symbols such as ``<s>`` are treated as ordinary
    text, and tied merges are applied leftmost first. Null and duplicate ids pass through. Other
    columns are ignored, and empty input returns an empty result.
    """
    schema = "doc_id long, piece_ids array<int>, n_pieces long, round_trip boolean"
    return map_batches(
        docs_df.select("doc_id", "text"), partial(_encode_batch, model=model), schema
    )


def decode(encoded_df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's ``piece_ids``, returning ``doc_id`` and ``text``.

    A null or empty list decodes to an empty string. Control pieces are dropped, null or
    out-of-range ids map to the unknown piece, and invalid UTF-8 bytes become U+FFFD.
    """

    def decode_batch(batch: pa.RecordBatch) -> Columns:
        return {
            "doc_id": batch["doc_id"],
            "text": decode_id_lists(batch["piece_ids"], model),
        }

    ids_df = encoded_df.select("doc_id", "piece_ids")
    return map_batches(ids_df, decode_batch, "doc_id long, text string")


def encode_texts(texts: pa.Array, model: PieceModel) -> pa.LargeListArray:
    """Encode each text as a list of piece ids.

    Texts can be split safely between two bytes that are never adjacent within a piece. This
    pre-tokenizes them into words and punctuation, and each distinct part is segmented only once.
    """
    data, offsets = to_bytes(pc.replace_substring(texts.fill_null(""), SPACE_MARK, " "))
    if model.add_space:
        non_empty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][non_empty], ord(" "))
        offsets = offsets + lengths_to_offsets(non_empty)
    is_split = np.ones(len(data) + 1, bool)
    is_split[1:-1] = ~model.inner_byte_pairs[
        data[:-1].astype(np.uint16) << 8 | data[1:]
    ]
    is_split[offsets] = True
    splits = np.flatnonzero(is_split)
    parts = pc.dictionary_encode(from_bytes(data, splits))

    lattice = Lattice(model)
    distinct = parts.dictionary
    sizes = pc.binary_length(distinct).to_numpy()
    paths = [
        lattice.segment(distinct[chunk])
        for chunk in chunk_slices(sizes, _BYTES_PER_LATTICE)
    ]
    paths = (
        pa.chunked_array(paths, pa.large_list(pa.int32()))
        .combine_chunks()
        .take(parts.indices)
    )
    ids = paths.values.to_numpy()
    id_offsets = paths.offsets.to_numpy()[np.searchsorted(splits, offsets)]

    # Without byte fallback, a run of unknown characters collapses into a single unknown piece.
    if (is_unknown := ids == model.unknown_id).any():
        keep_mask = np.concatenate(
            [[True], ~(is_unknown[1:] & is_unknown[:-1]), [True]]
        )
        keep_mask[id_offsets] = True
        ids = ids[keep_mask[:-1]]
        id_offsets = lengths_to_offsets(keep_mask[:-1])[id_offsets]
    return pa.LargeListArray.from_arrays(id_offsets, ids)


def decode_id_lists(id_lists: pa.Array, model: PieceModel) -> pa.Array:
    """Decode each list of piece ids to text."""
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    ids = np.where((ids >= 0) & (ids < len(model.surfaces)), ids, model.unknown_id)
    data, offsets = to_bytes(model.surfaces.take(ids))
    texts = from_bytes(
        data,
        offsets[lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())],
    )
    if model.add_space:
        stripped = pc.binary_replace_slice(texts, 0, 1, b"")
        texts = pc.if_else(pc.starts_with(texts, " "), stripped, texts)
    try:
        return texts.cast(pa.large_string())
    except pa.ArrowInvalid:
        return pa.array([text.decode(errors="replace") for text in texts.to_pylist()])


def _encode_batch(batch: pa.RecordBatch, model: PieceModel) -> Columns:
    ids = encode_texts(batch["text"], model)
    round_trip = pc.equal(decode_id_lists(ids, model), batch["text"].fill_null(""))
    return {
        "doc_id": batch["doc_id"],
        "piece_ids": ids,
        "n_pieces": ids.value_lengths(),
        "round_trip": round_trip,
    }
