"""Locate public tokenizer files. They are read on the submitting machine and shipped with the job."""

from __future__ import annotations

import os
from pathlib import Path

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"
PIECE_BPE = "piece_bpe_32k.model"

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def vocabulary_path(file_name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise RuntimeError(
            f"Set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {file_name}"
        )
    return str(Path(directory, file_name))
