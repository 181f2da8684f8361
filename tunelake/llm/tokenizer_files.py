"""File names and path resolution for public tokenizers."""

from __future__ import annotations

import os
from pathlib import Path

BYTE_BPE = "byte_bpe_50k.json"
PIECE_BPE = "piece_bpe_32k.model"


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the file's path in ``folder``, defaulting to ``$TOKENIZER_DIR``. Only the driver needs the file."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name
