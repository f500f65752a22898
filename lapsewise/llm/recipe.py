"""Configuration for building the training corpus."""

import os

from lapsewise.llm.jaccard_join import SimilarityConfig
from lapsewise.llm.mixing import MixtureConfig

DEDUP_SIMILARITY = SimilarityConfig(shingle_words=5, threshold=0.8)
MIN_REPEAT_BYTES = 100
MIXTURE = MixtureConfig(weights=(3, 1, 2), budget=1.5, max_epochs=2)
SEQUENCE_LENGTH = 1024
TOKENIZER = "byte_bpe_50k.json"


def tokenizer_file(tokenizer_dir: str | None = None) -> str:
    """Return the tokenizer file path in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
