"""Fast token ids for BPE vocabularies with word ends, equal to those of their tokenizer file.

Such vocabularies drop white space, so a text's ids are those of its words in
order, and words recur. Ids are kept per word. New words are merged with the
file's merge list as byte ranks, in which a marker byte stands for the word end.
"""

from __future__ import annotations

import json
import re
import unicodedata

import numpy as np

MAX_CACHED_WORDS = 500_000
END = "\0"
# The marker, and control characters that str.split takes for white space and Unicode does not.
UNUSUAL = re.compile("[\x00\x1c-\x1f]")


def byte_names() -> dict[str, int]:
    """The characters by which byte-level vocabularies name the 256 bytes.

    Visible Latin-1 characters stand for their own byte, the others for characters from 256 on.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class WordEncoder:
    """Encodes texts with a tokenizer file whose model is BPE with the word end ``</w>``."""

    def __init__(self, path: str):
        import regex
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        with open(path, encoding="utf-8") as file:
            parts = json.load(file)
        self.split = regex.compile(parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        names, ids = byte_names(), parts["model"]["vocab"]

        def as_bytes(token: str) -> bytes:
            stem = token.removesuffix("</w>")
            return bytes(names[c] for c in stem) + END.encode() * (stem != token)

        merges = [m if isinstance(m, list) else m.split(" ") for m in parts["model"]["merges"]]
        # A last byte and the word end merge before anything else.
        order = [c + "</w>" for c, b in names.items() if b] + list(names) + ["".join(m) for m in merges]
        self.ids = np.array([ids.get(token, 0) for token in order], "<u4")
        self.merge = tiktoken.Encoding("words", pat_str=f"[^{END}]+{END}", special_tokens={}, mergeable_ranks={
            as_bytes(token): rank for rank, token in enumerate(order)}).encode_ordinary
        self.known: dict[str, bytes] = {}

    def _word(self, word: str) -> bytes:
        if not word.isascii():
            # One by one, since the tokenizer's lower case doesn't depend on a letter's neighbours.
            word = "".join(map(str.lower, unicodedata.normalize("NFC", word)))
        return self.ids[self.merge(END.join(self.split(word.lower() if word.isascii() else word)) + END)].tobytes()

    def encode(self, text: str) -> bytes:
        """Little-endian unsigned 32-bit ids."""
        if UNUSUAL.search(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        known, words = self.known, text.split()
        if len(known) > MAX_CACHED_WORDS:
            known.clear()
        for word in set(words).difference(known):
            known[word] = self._word(word)
        return b"".join(map(known.__getitem__, words))
