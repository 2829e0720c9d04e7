"""Token ids of whole texts as the tokenizers library gives them."""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import tiktoken
from tokenizers import Tokenizer

# White space that a word counter may not meet in a text.
CONTROL_SPACE = re.compile("[\x1c-\x1f]")
# Byte-level vocabularies write a printable byte as itself and the n-th other byte as character 256 + n.
PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_SIGNS = {b: 256 + n for n, b in enumerate(sorted(set(range(256)) - PRINTABLE))}
BYTES = {chr(sign): byte for byte, sign in BYTE_SIGNS.items()} | {chr(b): b for b in PRINTABLE}
WORD_END = "</w>"
END_BYTE = b"\0"  # stands for a word's end; texts that hold it go to the library

LETTERS = "A-Za-zÀ-ÖØ-öø-ɏ"
# Characters that every version of Unicode sorts into letters, digits, white space and others in the same way.
UNCOMMON = re.compile(f"[^\t\n\r -~{LETTERS}«»°§–—‘’“”„…€]")
# How the two kinds of vocabulary split such a text before merging.
SPACED = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
UNSPACED = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{LETTERS}]+|[0-9]|[^\\s0-9{LETTERS}]+")
TRIAL = ["It's the Thirteenth,  zurück\n\n in 1987... Été;\tAÑOS's (x+y)='don't' ", "", "\n", "ab cd"]


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file below ``folder``, by default the one TOKENIZER_DIR names on this machine."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def id_bytes(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return array("I", ids).tobytes()


class TextEncoder:
    """Encode whole texts exactly as the tokenizers library does, without added special tokens.

    Texts of common characters are merged by the faster tiktoken library, with the ids as
    ranks. Texts with special strings or other characters, and all texts for vocabularies
    of another kind, go to the tokenizers library.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        names = self.tokenizer.get_vocab(with_added_tokens=False)
        self.by_word = any(n.endswith(WORD_END) for n in names)
        self.merges = None
        if all(c in BYTES for n in names for c in n.removesuffix(WORD_END)):
            raw = {bytes(map(BYTES.__getitem__, n.removesuffix(WORD_END))) + END_BYTE * n.endswith(WORD_END): i for n, i in names.items()}
            pattern = r"[^\x00]*\x00" if self.by_word else SPACED
            self.merges = tiktoken.Encoding("texts", pat_str=pattern, mergeable_ranks=raw, special_tokens={})
            if [*map(self._merged, TRIAL)] != self._ids(TRIAL):
                self.merges = None

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [id_bytes(e.ids) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _merged(self, text: str) -> bytes:
        if self.by_word:
            text = "\0".join([*UNSPACED.findall(text.lower()), ""])
        return self.merges.encode_to_numpy(text, disallowed_special=()).tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        common = [bool(self.merges) and not UNCOMMON.search(t) and not any(s in t for s in self.special) for t in texts]
        others = iter(self._ids([t for t, c in zip(texts, common) if not c]))
        return [self._merged(t) if c else next(others) for t, c in zip(texts, common)]


@lru_cache(maxsize=4)
def text_encoder(name: str, folder: str | None = None) -> TextEncoder:
    """The encoder of this Python process for a vocabulary file."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TextEncoder(tokenizer_path(name, folder))
