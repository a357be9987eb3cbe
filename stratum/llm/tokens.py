"""Fast token ids for vocabularies whose tokens never reach across white space."""

from __future__ import annotations

import os
from struct import pack

WORD_VOCABULARY = "word_bpe_49k.json"
#: The first character after the Latin letters whose composed form is their only one.
LATIN_END = "\u0250"


def vocabulary_path(folder: str | None = None, name: str = WORD_VOCABULARY) -> str:
    """Path of a vocabulary file; the folder defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordTokens(dict):
    """Ids of white-space separated pieces as little-endian 32-bit bytes, looked up once each.

    Words recur, so most of a text is answered from the cache. Words of Latin
    letters pass the normaliser and the splitter whole, so they go straight to
    the vocabulary's merge model; anything else takes the full tokenizer. The
    cache is emptied when it holds ``limit`` pieces.
    """

    def __init__(self, vocabulary: str, limit: int = 1_000_000):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        super().__init__()
        self.tokenizer = Tokenizer.from_str(vocabulary)
        spelling = ByteLevel(add_prefix_space=False, use_regex=False)
        self.spelt = {c: spelling.pre_tokenize_str(chr(c))[0][0] for c in range(0x80, ord(LATIN_END)) if chr(c).isalpha()}
        self.limit, self.merge = limit, self.tokenizer.model.tokenize
        #: The bytes of each id, shared by all words that are a single token.
        self.packed = [_packed([i]) for i in range(max(self.tokenizer.get_vocab().values()) + 1)]
        apart, whole = self._full("ab") + self._full("cd,"), self._full(" ab \n\t cd, ")
        if apart != whole:
            raise ValueError("this vocabulary has tokens that depend on white space")

    def _full(self, piece: str) -> bytes:
        return _packed(self.tokenizer.encode(piece, add_special_tokens=False).ids)

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= self.limit:
            self.clear()
        word = piece.lower()
        if word.isalpha() and (word.isascii() or max(word) < LATIN_END):
            word = word if word.isascii() else word.translate(self.spelt)
            packed = self.packed
            ids = b"".join([packed[t.id] for t in self.merge(word)])
        elif word.endswith((".", ",")) and _latin(word[:-1]):
            ids = self[piece[:-1]] + self[piece[-1]]
        else:
            ids = self._full(piece)
        self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of a whole text, the same as one call of the tokenizer on it."""
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


def _latin(word: str) -> bool:
    """Letters that the normaliser leaves whole, so that signs next to them stay apart."""
    return word.isalpha() and (word.isascii() or max(word) < LATIN_END)


def _packed(ids: list[int]) -> bytes:
    return pack(f"<{len(ids)}I", *ids)


def read_vocabulary(path: str) -> str:
    """The vocabulary's text, read once by Spark's driver and sent to the tasks, so executors need no copy."""
    with open(path, encoding="utf-8") as file:
        return file.read()
