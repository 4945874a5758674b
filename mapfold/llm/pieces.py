"""The pieces of a SentencePiece vocabulary, as operators on texts need them."""

from __future__ import annotations

import os

from sentencepiece import SentencePieceProcessor

SPACE = "▁"

#: Scores from here down mark pieces that only encode runs of spaces.
UNRANKED = -1e8


def read_pieces(path: str | None = None) -> list[tuple[str, float]]:
    """(piece, score) of every id of a model file; by default ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR.

    Control ids have an empty piece; the 256 byte ids are written ``<0x00>`` to ``<0xFF>``.
    """
    model = SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    pieces = []
    for i in range(model.vocab_size()):
        piece = "" if model.is_control(i) or model.is_unknown(i) else model.id_to_piece(i)
        if SPACE in piece.lstrip(SPACE):
            raise ValueError(f"piece {piece!r} goes beyond a word; words can't be encoded one by one")
        pieces.append((piece, model.get_score(i)))
    return pieces


def byte_ids(pieces: list[tuple[str, float]]) -> list[int]:
    """The ids that stand for the bytes 0 to 255."""
    ids = {p: i for i, (p, _) in enumerate(pieces)}
    return [ids[f"<0x{b:02X}>"] for b in range(256)]
