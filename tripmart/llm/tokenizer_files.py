"""Locate and read tokenizer definitions. They are read once and sent to the executors with the job."""

import os
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def read_tokenizer_file(name: str, directory: str | None = None) -> str:
    """Read a tokenizer file from ``directory``, which defaults to the TOKENIZER_DIR environment variable."""
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise ValueError(
            f"pass the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return Path(directory, name).read_text(encoding="utf-8")
