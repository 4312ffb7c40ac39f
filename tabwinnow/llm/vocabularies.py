"""Read the vocabularies of public tokenizers.

Files are read on the driver and their contents are sent to the tasks. A bare file name is resolved against the
directory in the ``TOKENIZER_DIR`` environment variable.
"""

import base64
import os
from pathlib import Path

MULTILINGUAL_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"


def resolve_path(file: str) -> Path:
    if os.path.dirname(file):
        return Path(file)
    if "TOKENIZER_DIR" not in os.environ:
        raise FileNotFoundError(
            f"give the path of {file}, or name its folder in TOKENIZER_DIR"
        )
    return Path(os.environ["TOKENIZER_DIR"], file)


def read_ranks(file: str) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file, in which each line holds a Base64-encoded token and its rank."""
    lines = map(bytes.split, resolve_path(file).read_bytes().strip().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def read_pieces(file: str) -> list[bytes]:
    """Return the sorted, distinct pieces of a vocabulary. Word-initial pieces are prefixed with a space.

    Supports ``.tiktoken`` rank files and SentencePiece ``.model`` files. Any other file is read as a WordPiece
    list, with one piece per line and a ``##`` prefix on continuation pieces.
    """
    path = resolve_path(file)
    if path.suffix == ".tiktoken":
        pieces = list(read_ranks(file))
    elif path.suffix == ".model":
        pieces = _read_sentencepiece_model(path)
    else:
        pieces = [
            line[2:] if line.startswith(b"##") else b" " + line
            for line in path.read_bytes().split()
        ]
    return sorted(set(pieces) - {b""})


def _read_sentencepiece_model(path: Path) -> list[bytes]:
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=str(path))
    pieces = []
    for piece_id in range(len(model)):
        piece = model.id_to_piece(piece_id)
        if model.is_byte(piece_id):
            pieces.append(bytes([int(piece.strip("<>"), 16)]))
        elif not (model.is_control(piece_id) or model.is_unknown(piece_id)):
            pieces.append(piece.replace("\N{LOWER ONE EIGHTH BLOCK}", " ").encode())
    return pieces
