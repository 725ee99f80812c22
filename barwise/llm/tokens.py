"""Token ids of many texts by a byte-level BPE vocabulary."""

from __future__ import annotations

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from barwise.llm.arrow import WorkerCache

# Split of byte-level vocabularies: contractions, then runs of letters, digits, other signs and white space.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_loaded = WorkerCache()


def byte_ranks(vocabulary: dict[str, int]) -> dict[bytes, int]:
    """Ids by token bytes, from a vocabulary that writes unprintable bytes as characters from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in plain}
    letters.update({chr(256 + i): b for i, b in enumerate(sorted(set(range(256)).difference(plain)))})
    return {bytes(letters[c] for c in token): rank for token, rank in vocabulary.items()}


class TextEncoder:
    """Ids of a byte-level ``tokenizers`` file, computed several times faster by ``tiktoken``."""

    def __init__(self, path: str):
        tokenizer = Tokenizer.from_file(path)
        self.special = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()}
        ranks = byte_ranks({t: i for t, i in tokenizer.get_vocab().items() if t not in self.special})
        self.bpe = tiktoken.Encoding("ids", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=self.special)

    def __call__(self, text: str | None) -> np.ndarray:
        """Ids as little-endian 32-bit integers; none for a null text."""
        if text and any(token in text for token in self.special):
            return np.array(self.bpe.encode(text, allowed_special="all"), "<u4")
        return np.array(self.bpe.encode_ordinary(text) if text else [], "<u4")


def encoder(path: str) -> TextEncoder:
    """The encoder of a tokenizer file, loaded once in each Python worker."""
    if path not in _loaded:
        _loaded[path] = TextEncoder(path)
    return _loaded[path]
