"""Token ids of whole texts with a public tokenizer file, each word encoded once per process.

The ids of a text are the ids of its white-space-separated words end to end,
for a tokenizer whose pre-tokens never span white space.  Most words of a
corpus repeat, so a memo of word -> ids saves most of the work.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterable

import numpy as np
from tokenizers import Tokenizer

#: Words kept per process; the memo starts anew beyond it, which changes no result.
MEMO_WORDS = 1_200_000
ID_BYTES = 4
#: Marks tokens of the vocabulary that end a run.
WORD_END = "</w>"
#: ASCII signs that never belong to the letters or digits before them; an apostrophe can.
SIGNS = b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"


class WordMemoTokenizer:
    """Encodes texts to little-endian unsigned 32-bit ids, equal to ``Tokenizer.encode(add_special_tokens=False)``.

    ``path`` must be a lower-casing tokenizer that drops white space and keeps
    letters, digits and punctuation apart, as ``word_bpe_49k.json`` does.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.vocab_size = self.tokenizer.get_vocab_size()
        self.memo: dict[bytes, bytes] = {}
        #: Whether a token ends a run of letters, digits or signs.
        self.ends = np.zeros(self.vocab_size, bool)
        self.ends[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(WORD_END)]] = True

    def _encode_letters(self, words: list[bytes]) -> Iterable[tuple[bytes, bytes]]:
        """Ids of ``words`` that are letters alone, encoded as one text, which is cheaper, and cut at their ends.

        Each word has at least one end.  If there are more ends than words, some
        letter was more than one after all, and the words are encoded one by one.
        """
        (encoding,) = self.tokenizer.encode_batch_fast([b" ".join(words).decode()], add_special_tokens=False)
        ids = np.asarray(encoding.ids, "<u4")
        cuts = np.flatnonzero(self.ends[ids]) + 1
        if len(cuts) != len(words):
            return self._encode_words(words)
        data, cuts = ids.tobytes(), (cuts * ID_BYTES).tolist()
        return zip(words, (data[a:b] for a, b in zip([0, *cuts], cuts)))

    def _encode_words(self, words: list[bytes]) -> Iterable[tuple[bytes, bytes]]:
        """Ids of ``words``, encoded in one call and cut at the words' borders."""
        encoding = self.tokenizer.encode([w.decode() for w in words], is_pretokenized=True, add_special_tokens=False)
        ids = np.asarray(encoding.ids, "<u4").tobytes()
        cuts = np.searchsorted(np.asarray(encoding.word_ids, np.int64), np.arange(len(words) + 1)) * ID_BYTES
        cuts = cuts.tolist()
        return zip(words, (ids[a:b] for a, b in zip(cuts, cuts[1:])))

    def _learn(self, words: set[bytes]) -> None:
        """Add ``words`` to the memo; signs after a letter or digit are encoded apart from it."""
        memo = self.memo
        ended = {w: core for w in words if (core := w.rstrip(SIGNS)) != w and core[-1:].isalnum() and b"<|" not in w}
        parts = {*ended.values(), *(w[len(core) :] for w, core in ended.items())}
        plain = [w for w in (words - ended.keys()) | parts if w not in memo]
        letters = [w for w in plain if w.decode().isalpha()]
        others = list(set(plain).difference(letters))
        for words, encode in ((letters, self._encode_letters), (others, self._encode_words)):
            for i in range(0, len(words), 20_000):
                memo.update(encode(words[i : i + 20_000]))
        for w, core in ended.items():
            memo[w] = memo[core] + memo[w[len(core) :]]

    def encode_all(self, texts: Iterable[str | None]) -> list[bytes]:
        """The ids of each text, 4 bytes each; a null text has none."""
        split = [_words((t or "").encode()) for t in texts]
        if len(self.memo) > MEMO_WORDS:
            self.memo = {}
        memo = self.memo
        found = [list(map(memo.get, ws)) for ws in split]
        partly = [i for i, ids in enumerate(found) if None in ids]
        if partly:
            self._learn({w for i in partly for w, ids in zip(split[i], found[i]) if ids is None})
            for i in partly:
                found[i] = [memo[w] if ids is None else ids for w, ids in zip(split[i], found[i])]
        return [b"".join(ids) for ids in found]


def _words(data: bytes) -> list[bytes]:
    # Lower case saves memo entries.  Not where a special token's string could arise,
    # nor before combining marks, which some small letters join and their capitals don't.
    if b"<|" not in data and b"\xcc" not in data:
        data = data.lower()
    return data.split()


@functools.lru_cache(maxsize=2)
def shared_tokenizer(path: str) -> WordMemoTokenizer:
    """One tokenizer and memo for all tasks of a worker process."""
    return WordMemoTokenizer(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
