"""Load pretrained tokenizer files."""

import os
from pathlib import Path


def read_tokenizer(path: str) -> bytes:
    """Read a tokenizer file, resolving a relative ``path`` against ``$TOKENIZER_DIR``.

    Only the driver reads the file; executors receive its contents by broadcast.
    """
    return Path(os.environ.get("TOKENIZER_DIR", ""), path).read_bytes()
