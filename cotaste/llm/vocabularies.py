"""Locate and read the vocabulary files of public tokenizers."""

import os
from pathlib import Path

import numpy as np

# Token ids are packed into one binary value per text, in the layout that training jobs memory-map.
ID_TYPE = np.dtype("<u4")


def read_vocabulary(path: str) -> bytes:
    """Read a file on the submitting machine. A bare file name is resolved against ``TOKENIZER_DIR``."""
    if os.path.dirname(path):
        return Path(path).read_bytes()
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Give the path of {path}, or set TOKENIZER_DIR to the folder that holds it."
        )
    return Path(os.environ["TOKENIZER_DIR"], path).read_bytes()
