"""Vocabulary files for public tokenizers. They are read on the driver and serialised with the tasks."""

import base64
import os
from pathlib import Path


def vocabulary_path(filename: str, folder: str | None = None) -> str:
    """Return the path to `filename` in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], filename))


def read_ranked_pieces(path: str) -> list[bytes]:
    """Read the pieces from a `.tiktoken` file, where each line holds a Base64-encoded piece and its rank."""
    return [
        base64.b64decode(line.split(b" ")[0])
        for line in Path(path).read_bytes().splitlines()
        if line
    ]
