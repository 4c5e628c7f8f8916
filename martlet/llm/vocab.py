"""Fast encoders for published BPE vocabularies in the ``tokenizers`` JSON format."""

from __future__ import annotations

import json

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

# How byte-level tokenizers cut text before they merge: contractions, then runs
# of letters, digits or symbols with the space before them, then white space.
BYTE_LEVEL_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# Marks the end of a word in the byte strings of WordBpe's vocabulary.
END = "\x01"

# Words whose ids one worker remembers before it starts anew.
CACHED_WORDS = 500_000

_LOADED: dict[tuple[type, str], object] = {}


def byte_symbols() -> dict[str, int]:
    """The byte that each symbol of a byte-level vocabulary stands for.

    Printable Latin-1 bytes are written as themselves, the others as the
    characters from 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(others)}


def load(kind: type, spec: str):
    """This worker's encoder for a tokenizer, kept between tasks."""
    if (kind, spec) not in _LOADED:
        _LOADED[kind, spec] = kind(spec)
    return _LOADED[kind, spec]


class ByteBpe:
    """A byte-level BPE vocabulary: encodes any text and decodes it again without loss."""

    def __init__(self, spec: str):
        parsed, of = json.loads(spec), byte_symbols()
        if parsed["normalizer"] or parsed["pre_tokenizer"].get("add_prefix_space", True):
            raise ValueError("only byte-level tokenizers without normalizer and prefix space are supported")
        special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        ranks = {bytes(of[c] for c in token): i for token, i in parsed["model"]["vocab"].items() if token not in special}
        self.encoding = tiktoken.Encoding("vocabulary", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.table = {i: b for b, i in ranks.items()} | {i: t.encode() for t, i in special.items()}

    def encode(self, text: str) -> np.ndarray:
        return np.array(self.encoding.encode(text, allowed_special="all"), np.int32)

    def to_bytes(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.table.__getitem__, ids.tolist()))

    def join(self, left: np.ndarray, right: np.ndarray, agree: int = 4) -> np.ndarray:
        """The ids of two neighbouring texts, from the ids of each.

        A window around the seam is encoded again and grows until it begins
        with the left side's tokens and ends with the right side's. BPE output
        is right where every pair of neighbouring tokens is, so tokens further
        out stand as they are.
        """
        reach = 4 * agree
        while len(left) and len(right):
            a, b = left[-reach:], right[:reach]
            whole_left, whole_right = len(a) == len(left), len(b) == len(right)
            try:
                window = self.encode(self.to_bytes(np.concatenate([a, b])).decode("utf-8"))
            except UnicodeDecodeError:  # the window begins or ends inside a character
                reach += 1
                continue
            if ((whole_left or np.array_equal(window[:agree], a[:agree]))
                    and (whole_right or np.array_equal(window[-agree:], b[-agree:]))):
                return np.concatenate([left[:len(left) - len(a)], window, right[len(b):]])
            reach *= 2
        return left if len(left) else right


class WordBpe:
    """A BPE vocabulary whose words end in ``</w>`` and whose white space is dropped.

    Words repeat, so a worker remembers the ids of those it has met. New words
    go through one call for many, with a mark after each; the few pieces with
    control characters or special tokens go through the tokenizer itself.
    """

    def __init__(self, spec: str):
        parsed, of = json.loads(spec), byte_symbols()
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        special = {t["content"] for t in parsed["added_tokens"]}
        as_bytes = lambda t: bytes(of[c] for c in t.removesuffix("</w>")) + END.encode() * t.endswith("</w>")
        ranks = {as_bytes(t): i for t, i in parsed["model"]["vocab"].items() if t not in special}
        self.encoding = tiktoken.Encoding("words", pat_str=f"[^{END}]+{END}", mergeable_ranks=ranks, special_tokens={})
        self.ends = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends[[i for b, i in ranks.items() if b.endswith(END.encode())]] = True
        self.words = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
        self.known: dict[str, bytes] = {}

    def _learn(self, pieces: list[str]) -> None:
        # Printable pieces hold no white space and no mark; the tokenizer lower-cases and composes them.
        plain = [p for p in pieces if p and p.isprintable() and "<|" not in p]
        lowered = self.tokenizer.normalizer.normalize_str(" ".join(plain)).split(" ") if plain else []
        words = [self.words.findall(p) for p in lowered]
        flat = [w for ws in words for w in ws]
        ids = np.array(self.encoding.encode_ordinary(END.join(flat) + END) if flat else [], np.uint32)
        ends = np.concatenate([[0], np.flatnonzero(self.ends[ids]) + 1])[np.cumsum([0, *map(len, words)])]
        raw = ids.tobytes()
        self.known.update((p, raw[4 * a:4 * b]) for p, a, b in zip(plain, ends, ends[1:]))
        other = [p for p in pieces if p not in self.known]
        for piece, code in zip(other, self.tokenizer.encode_batch_fast(other, add_special_tokens=False)):
            self.known[piece] = np.array(code.ids, np.uint32).tobytes()

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        split = [t.replace("\n", " ").split(" ") for t in texts]
        self._learn(list({p for s in split for p in s} - self.known.keys()))
        return [b"".join(map(self.known.__getitem__, s)) for s in split]
