"""Token ids of whole texts, exactly as the tokenizers library gives them."""

from __future__ import annotations

import functools
import os
import re
import unicodedata

# A text may be cut before a blank without changing its tokens, unless the blank lies inside
# a longer run of white space. Texts with such runs, or with what may be a special token, go
# to the library whole.
NOT_BY_WORD = re.compile(r"\s \s|<\|")
MARKS = (",", ".")
KNOWN_WORDS = 750_000  # in each Python process: about 150 MB
BETWEEN, WORDS_AT_ONCE = "|", 500  # new words go to the library in one string, with this mark between them


@functools.cache
def stays_letter(char: str) -> bool:
    """Whether ``char`` still ends in a letter once a vocabulary has normalised it. Some letters
    become a letter and a combining mark, which shares a token with punctuation behind it."""
    return unicodedata.normalize("NFC", char).lower()[-1:].isalpha()


class Encoder:
    """Encodes by word and remembers the words: natural text repeats them, and the library is
    slow by comparison. Ids come as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        self.known: dict[str, bytes] = {}  # by the word behind a blank
        self.marks = dict(zip(MARKS, self._whole(list(MARKS))))
        self.between = self._whole([" " + BETWEEN])[0]

    def _whole(self, texts: list[str]) -> list[bytes]:
        import numpy as np

        found = self.library.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, dtype="<u4").tobytes() for e in found]

    def _words(self, words: list[str]) -> dict[str, bytes]:
        """The ids of each word behind a blank. A string for every word would take twice the time."""
        import numpy as np

        apart = [w for w in words if BETWEEN in w or not w] if len(self.between) == 4 else words
        found = dict(zip(apart, self._whole([" " + w for w in apart])))
        words = [w for w in words if w not in found]
        groups = [words[i:i + WORDS_AT_ONCE] for i in range(0, len(words), WORDS_AT_ONCE)]
        for group, ids in zip(groups, self._whole([f" {f' {BETWEEN} '.join(group)} {BETWEEN}" for group in groups])):
            ends = (np.flatnonzero(np.frombuffer(ids, "<u4") == np.frombuffer(self.between, "<u4")) * 4).tolist()
            found.update(zip(group, [ids[a:b] for a, b in zip([0, *[e + 4 for e in ends]], ends)], strict=True))
        return found

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; none for null and empty ones."""
        cut = [None if not t or NOT_BY_WORD.search(t) else t.split(" ") for t in texts]
        new = {w for words in cut if words for w in words[1:]}.difference(self.known)
        if new:
            if len(self.known) + len(new) > KNOWN_WORDS:
                self.known.clear()
                new = {w for words in cut if words for w in words[1:]}
            # a comma or full stop behind a letter is a token of its own
            marked = [w for w in new if w[-1:] in MARKS and stays_letter(w[-2:-1])]
            words = list(new.difference(marked).union({w[:-1] for w in marked}.difference(self.known)))
            self.known.update(self._words(words))
            for w in marked:
                self.known[w] = self.known[w[:-1]] + self.marks[w[-1]]
        whole = [t for t, words in zip(texts, cut) if t and words is None]
        first = [words[0] for words in cut if words]
        rest = iter(self._whole(whole))
        heads = iter(self._whole(first))
        known = self.known
        return [b"" if not t else next(rest) if words is None else next(heads) + b"".join([known[w] for w in words[1:]])
                for t, words in zip(texts, cut)]


@functools.cache
def encoder(path: str) -> Encoder:
    """One encoder a Python process; Spark reuses its workers, so tasks share the known words."""
    return Encoder(path)


def tokenizer_path(name: str) -> str:
    """A vocabulary file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
