"""Settings that the built-in queries and the corpus pipeline apply on top of operator defaults."""

import os
from pathlib import Path

NUM_SHARDS = 40
# Repeated passages longer than PASSAGE_WORDS are flagged even if they are too short to be removed.
# In prose that is about 300 bytes or more, so the search threshold is set slightly lower.
PASSAGE_WORDS, PASSAGE_BYTES = 50, 240
# Assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1


def get_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the tokenizer file path in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE)
