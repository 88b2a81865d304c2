"""Encode whole texts into token ids inside Spark tasks.

``TextEncoder`` gives what the tokenizer's own ``encode`` gives. For
byte-level BPE vocabularies it is several times as fast: such a tokenizer
never joins a character to a blank that follows it, nor a letter to a
punctuation mark. So texts can be cut there, and each distinct piece of a
batch of texts is looked up or encoded once.
Texts that hold an added token's string, such as an end mark, go to the
tokenizer whole: it finds these tokens before it splits the text.
"""

from __future__ import annotations

import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# A blank is no place to cut if white space is on both sides of it, or before it and nothing after. \x1c to \x1f
# are white space to Python but not to the tokenizers; a needless match only costs time.
_WITHIN_SPACE = re.compile(r" (?<=\s )(?:\s|\Z)")
_BLANK = re.compile(r"(?<![^\S\x1c-\x1f])(?= )|(?= [\S\x1c-\x1f])")
# A letter or digit, and an ASCII character after it that is neither nor a blank.
_LETTER_END = r"([\pL\pN])([\x01-\x1f!-/:-@\[-`{-\x7f])"


def read_tokenizer(path: str) -> str:
    """The tokenizer file's JSON, to be sent to the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def _byte_characters() -> dict[int, str]:
    """The character by which byte-level vocabularies write each byte."""
    seen = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    return dict(zip([*seen, *sorted(set(range(256)) - set(seen))], map(chr, [*seen, *range(256, 512)])))


_BYTE_CHARACTERS = _byte_characters()


def _cuts_at_spaces(facts: dict) -> bool:
    """Whether the text is split by the usual byte-level pattern before BPE, and by nothing else."""
    split, model = facts.get("pre_tokenizer") or {}, facts.get("model") or {}
    plain = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
    added = [t for t in facts.get("added_tokens") or [] if not t.get("special")]
    changed = added or any(facts.get(k) for k in ("normalizer", "truncation", "padding"))
    return bool(plain and model.get("type") == "BPE" and not changed)


class TextEncoder:
    """Encodes texts as little-endian unsigned 32-bit ids. Added tokens' strings become their ids."""

    def __init__(self, tokenizer_json: str, cached_pieces: int = 1 << 20):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        facts = json.loads(tokenizer_json)
        self._by_piece = _cuts_at_spaces(facts)
        self._added = [t["content"] for t in facts.get("added_tokens") or []]
        self._pieces: dict[str, bytes] = {}
        self._cached_pieces = cached_pieces
        self._bytes = [i.to_bytes(4, "little") for i in range(self._tokenizer.get_vocab_size())] if self._by_piece else []

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        tokens, split = self._tokenizer.model.tokenize, self._tokenizer.pre_tokenizer.pre_tokenize_str
        # Letters, with or without a blank before them, are not split any more.
        words = [[p.encode().decode("latin-1").translate(_BYTE_CHARACTERS)] if p.removeprefix(" ").isalpha() else [w for w, _ in split(p)] for p in pieces]
        return [b"".join([self._bytes[t.id] for word in own for t in tokens(word)]) for own in words]

    def _ids_of(self, pieces: list[str]) -> list[bytes]:
        """Ids of distinct pieces."""
        found = list(map(self._pieces.get, pieces))
        new = [i for i, ids in enumerate(found) if ids is None]
        for i, ids in zip(new, self._encode_pieces([pieces[i] for i in new])):
            found[i] = ids
        if len(self._pieces) < self._cached_pieces:  # frequent pieces come early and stay
            self._pieces.update((pieces[i], found[i]) for i in new)
        return found

    def encode_all(self, texts: pa.Array) -> list[bytes]:
        """Ids of each text; none for NULL."""
        encoded, rows, marked = [b""] * len(texts), [], []
        for i, text in enumerate(texts.to_pylist()):
            if text and (not self._by_piece or "\0" in text or any(token in text for token in self._added)):
                encoded[i] = np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
            elif text:  # \0 marks where to cut
                rows.append(i)
                marked.append(_BLANK.sub("\0", text) if _WITHIN_SPACE.search(text) else text.replace(" ", "\0 "))
        if rows:
            cut = pc.split_pattern(pc.replace_substring_regex(pa.array(marked, pa.string()), _LETTER_END, "\\1\0\\2"), "\0")
            pieces = cut.flatten().dictionary_encode()
            ids = pa.array(self._ids_of(pieces.dictionary.to_numpy(zero_copy_only=False).tolist()), pa.binary()).take(pieces.indices)
            ends, data = np.frombuffer(ids.buffers()[1], "<i4")[cut.offsets.to_numpy()].tolist(), ids.buffers()[2].to_pybytes()
            for row, a, b in zip(rows, ends, ends[1:]):
                encoded[row] = data[a:b]
        return encoded

    def encode(self, text: str | None) -> bytes:
        return self.encode_all(pa.array([text], pa.string()))[0]


_ENCODERS: dict[int, TextEncoder] = {}


def encoder_for(tokenizer_json: str) -> TextEncoder:
    """This process's encoder for a tokenizer, kept so that later tasks find its pieces encoded."""
    key = hash(tokenizer_json)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = TextEncoder(tokenizer_json)
    return _ENCODERS[key]
