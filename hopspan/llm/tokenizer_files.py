"""Locate and read the vocabulary files of public tokenizers."""

from __future__ import annotations

import os
from pathlib import Path

BPE_TOKENIZER_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"


def read_tokenizer(path: str | None, default_name: str) -> bytes:
    """Read the tokenizer file at ``path``, defaulting to ``default_name`` in ``TOKENIZER_DIR``.

    The bytes are broadcast to executors, so the file only needs to exist on the driver.
    """
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"give the path of {default_name}, or set TOKENIZER_DIR to its folder"
        )
    return Path(path or Path(os.environ["TOKENIZER_DIR"], default_name)).read_bytes()
