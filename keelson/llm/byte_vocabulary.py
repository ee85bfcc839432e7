"""Encodes text with byte-level vocabularies of the tokenizers library."""

from __future__ import annotations

import json
import re

import numpy as np

#: How such vocabularies split text before they merge bytes.
_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
#: Of several spaces before a word, the last one belongs to the word.
_SPLIT = _WORDS + r"|\s+(?!\S)|\s+"
#: The same for text without two white-space characters in a row; this one is faster.
_SPLIT_SINGLE = _WORDS + r"|\s"
_two_spaces = re.compile(r"\s\s").search


def byte_spelling() -> dict[str, int]:
    """The character by which such vocabularies write each byte: printable bytes stand for
    themselves, the others for the characters from 256 on."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = (b for b in range(256) if b not in plain)
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteVocabulary:
    """A byte-level vocabulary whose ids follow the order of its merges.  The tiktoken library
    merges text by it, which takes a fraction of the tokenizers library's time.

    ``special_as_text`` reads the strings of special tokens in a text as ordinary text;
    otherwise they become their ids, as the tokenizers library does by itself.
    """

    def __init__(self, tokenizer_file: str, special_as_text: bool = False):
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        library = Tokenizer.from_file(tokenizer_file)
        rules = json.loads(library.to_str())
        splitter, model = rules["pre_tokenizer"] or {}, rules["model"]
        merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in model.get("merges", ())]
        if (
            rules["normalizer"]
            or (splitter.get("type"), splitter.get("use_regex"), splitter.get("add_prefix_space")) != ("ByteLevel", True, False)
            or any(model["vocab"][m] != i for i, m in enumerate(merged, len(model["vocab"]) - len(merged)))
        ):
            raise ValueError(f"{tokenizer_file}: not a byte-level vocabulary in the order of its merges")
        spelling = byte_spelling()
        ranks = {bytes(map(spelling.__getitem__, piece)): i for piece, i in model["vocab"].items()}
        self.token_bytes = {i: piece for piece, i in ranks.items()}
        self._any, self._single = (
            Encoding("bytes", pat_str=split, mergeable_ranks=ranks, special_tokens={}) for split in (_SPLIT, _SPLIT_SINGLE)
        )
        #: The ids of a text as a list; special tokens are ordinary text.
        self.ids = self._any.encode_ordinary
        self.special = [] if special_as_text else [t.content for t in library.get_added_tokens_decoder().values()]
        self.library = library if self.special else None  # it takes much memory

    def encode(self, text: str) -> np.ndarray:
        """The ids of a whole text, as unsigned 32-bit integers."""
        if any(s in text for s in self.special):
            return np.array(self.library.encode(text, add_special_tokens=False).ids, np.uint32)
        merge = self._any if _two_spaces(text) else self._single
        return merge.encode_to_numpy(text, disallowed_special=())
