"""Token ids of texts by a vocabulary file, for use inside tasks."""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import cache

import numpy as np

#: Words whose ids a Python worker keeps; beyond that it starts anew.
KEPT_WORDS = 700_000


@cache
def encoder(vocabulary: str | None = None) -> Callable[[str | None], bytes]:
    """A function from a text to its token ids, without special tokens, as little-endian unsigned 32-bit integers.

    vocabulary: a word-wise BPE file of the tokenizers library that each
    machine can read; by default word_bpe_49k.json in $TOKENIZER_DIR.  Such a
    vocabulary lower-cases text and never joins it across a space or a line end,
    so ids are kept word by word.  Null is taken as an empty text.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs a task for each core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))

    class Known(dict):
        """Ids by lower-case word; those of a word that is new are found when it is looked up."""

        def __missing__(self, word: bytes) -> bytes:
            if word[-1:] in (b".", b",") and word[-2:-1].isalpha():  # the mark after a letter is a token of its own
                return self[word[:-1]] + self[word[-1:]]
            found = tokenizer.encode_batch_fast([word.decode()], add_special_tokens=False)[0]
            ids = self[word] = np.array(found.ids, "<u4").tobytes()
            return ids

    known = Known()

    def encode(text: str | None) -> bytes:
        data = (text or "").encode("utf-8", "replace").replace(b"\n", b" ")
        if b"<|" not in data:  # case matters only in the names of special tokens
            data = data.lower()
        if len(known) > KEPT_WORDS:
            known.clear()
        return b"".join(map(known.__getitem__, data.split(b" ")))

    return encode
