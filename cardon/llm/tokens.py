"""Token ids of whole texts for a public tokenizer file, without running the tokenizer over the texts.

Pre-tokens never cross white space, so a text's tokens are those of its space-separated pieces in a row.
Pieces repeat a lot: each task keeps the ids of the pieces it has met. A new piece is split into pre-tokens;
most are vocabulary strings that encode alone as one token, which is proved once, before the job starts, by encoding
every vocabulary string. Only the others go through the tokenizer's merges, and pieces with characters
outside Latin-1 or special strings go through the whole tokenizer.
"""

from __future__ import annotations

import json
import os
import struct
from typing import NamedTuple

import regex
from tokenizers import Tokenizer

DEFAULT_FILE = "word_bpe_49k.json"
# Pieces whose ids a task remembers. When full, the later half is forgotten: common pieces come early.
REMEMBERED = 150_000
# Characters that need no Unicode normalisation and that no split pattern counts as white space.
_PLAIN = regex.compile(r"[!-~¡-ÿ]+")
# str.split() also divides at these, which the tokenizer does not take for white space.
_CONTROLS = regex.compile(r"[\x1c-\x1f]")
_SPACES = regex.compile(r"[\t-\r ]+")


class Vocabulary(NamedTuple):
    """A tokenizer file's text and the pre-tokens that are one token, as plain data to send to tasks."""

    source: str
    single: dict[str, int]


def tokenizer_path(name: str = DEFAULT_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_letters() -> dict[int, int]:
    """The printable character that byte-level vocabularies write for each byte, as a table for str.translate."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: b for b in shown} | {b: 256 + i for i, b in enumerate(hidden)}


def _plain_rules(spec: dict) -> tuple[str, str] | None:
    """The split pattern and word ending, if the file works by lower-casing, splitting and byte-level merges."""
    steps = (spec.get("normalizer") or {}).get("normalizers", [])
    splits = (spec.get("pre_tokenizer") or {}).get("pretokenizers", [])
    if ([s["type"] for s in steps] != ["NFC", "Replace", "Lowercase"] or steps[1]["content"] != " "
            or [s["type"] for s in splits] != ["Split", "ByteLevel"] or splits[1]["add_prefix_space"]
            or splits[1]["use_regex"] or not splits[0]["invert"] or spec.get("post_processor")):
        return None
    return splits[0]["pattern"]["Regex"], spec["model"].get("end_of_word_suffix") or ""


def load_vocabulary(path: str) -> Vocabulary:
    """Reads a tokenizer file and finds the vocabulary strings that encode alone as one token."""
    with open(path, encoding="utf-8") as f:
        source = f.read()
    spec = json.loads(source)
    rules = _plain_rules(spec)
    if rules is None:
        raise ValueError(f"{path}: not a lower-casing tokenizer whose pre-tokens end at white space")
    pattern, ending = regex.compile(rules[0]), rules[1]
    tokenizer = Tokenizer.from_str(source)
    back = {chr(v): k for k, v in byte_letters().items()}
    words = []
    for entry in spec["model"]["vocab"]:
        if entry.endswith(ending):
            raw = bytes(back[c] for c in entry[: len(entry) - len(ending)] if c in back)
            word = raw.decode("utf-8", "ignore")
            if _PLAIN.fullmatch(word) and pattern.fullmatch(word):
                words.append(word)
    encoded = tokenizer.encode_batch(words, add_special_tokens=False)
    return Vocabulary(source, {w: e.ids[0] for w, e in zip(words, encoded, strict=True) if len(e.ids) == 1})


class PieceIds(dict):
    """Maps a space-separated piece of text to its token ids as little-endian unsigned 32-bit numbers."""

    def __init__(self, vocabulary: Vocabulary, remembered: int = REMEMBERED):
        super().__init__()
        spec = json.loads(vocabulary.source)
        self._tokenizer = Tokenizer.from_str(vocabulary.source)
        self._merge = self._tokenizer.model.tokenize
        self._find = regex.compile(_plain_rules(spec)[0]).findall
        self._specials = tuple(t["content"] for t in spec["added_tokens"])
        self._letters = byte_letters()
        self._single = {w: struct.pack("<I", i) for w, i in vocabulary.single.items()}
        self._merged: dict[str, bytes] = {}
        self._remembered = remembered

    def __missing__(self, piece: str) -> bytes:
        if piece.isalpha() and (piece.isascii() or max(piece) < "\u0100"):
            ids = self._word(piece.lower())  # letters alone are one pre-token
        elif _PLAIN.fullmatch(piece) and not any(s in piece for s in self._specials):
            ids = b"".join(map(self._word, self._find(piece.lower())))
        else:
            found = self._tokenizer.encode(piece, add_special_tokens=False).ids
            ids = struct.pack(f"<{len(found)}I", *found)
        self._remember(self, piece, ids)
        return ids

    def _word(self, word: str) -> bytes:
        """The ids of one lower-case pre-token; only those that are neither one token nor known are merged."""
        ids = self._single.get(word) or self._merged.get(word)
        if ids is None:
            shown = word if word.isascii() else word.encode().decode("latin-1").translate(self._letters)
            found = [t.id for t in self._merge(shown)]
            ids = struct.pack(f"<{len(found)}I", *found)
            self._remember(self._merged, word, ids)
        return ids

    def _remember(self, known: dict[str, bytes], key: str, ids: bytes) -> None:
        if len(known) >= self._remembered:
            for old in list(known)[self._remembered // 2:]:
                del known[old]
        known[key] = ids

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text; NULL has none."""
        if not text:
            return b""
        pieces = _SPACES.split(text) if _CONTROLS.search(text) else text.split()
        return b"".join(map(self.__getitem__, pieces))


_ready: dict[int, PieceIds] = {}


def piece_ids(vocabulary: Vocabulary) -> PieceIds:
    """The encoder of this Python process; tasks that follow each other in it share what it remembers."""
    key = hash(vocabulary.source)
    if key not in _ready:
        _ready.clear()
        _ready[key] = PieceIds(vocabulary)
    return _ready[key]
