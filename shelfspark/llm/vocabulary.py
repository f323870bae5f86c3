"""Load tokenizer files and broadcast them to the executors."""

import os
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from shelfspark.errors import InputError

# Several times the size of the largest vocabularies in use.
MAX_FILE_BYTES = 128 << 20


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to $TOKENIZER_DIR."""
    if not (directory := directory or os.environ.get("TOKENIZER_DIR")):
        raise InputError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the contents of a ``tokenizers`` JSON file, so executors need no local copy."""
    if os.path.getsize(path) > MAX_FILE_BYTES:
        raise InputError(f"{path} is too large for a tokenizer file")
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


def parse_tokenizer(definition: str) -> Tokenizer:
    """Build a tokenizer from its JSON definition, with truncation and padding disabled."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def byte_symbols() -> list[str]:
    """Return the byte-level BPE alphabet: visible bytes as is, others remapped from U+0100 up."""
    placeholders = map(chr, range(256, 512))
    is_visible = [chr(byte).isprintable() and chr(byte) != " " for byte in range(256)]
    return [
        chr(byte) if is_visible[byte] else next(placeholders) for byte in range(256)
    ]
