"""Token ids of whole texts, found by encoding each distinct pre-token once.

For tokenizers that drop white space, a text's ids are the ids of its parts one after another, so a
worker encodes every distinct part once and looks up the rest.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from blotter.llm.words import Block, Words, WordRule, split_words

MAX_HELD_PARTS = 600_000

_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True
#: Punctuation that always starts a new pre-token after a letter. The bar is left out, as it stands
#: beside letters inside the names of special tokens.
_MARKS = np.zeros(256, bool)
_MARKS[[ord(c) for c in "!\"#$%&()*+,-./:;<=>?@[\\]^_`{}~"]] = True
_FOLDED = WordRule.make((0x20, 0x09, 0x0A, 0x0D), fold_case=True)
_PLAIN = WordRule.make((0x20, 0x09, 0x0A, 0x0D))


def default_tokenizer() -> str:
    """Path of the tokenizer file used when a caller names none."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def read_tokenizer(path: str) -> str:
    """The tokenizer's definition, to be sent to workers.

    Raises ValueError when its ids for a text are not the ids of its parts one after another.
    """
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    encode = Tokenizer.from_str(definition).encode
    parts = ["Don't", "stop", ",", "café", "42", ";", "THE", "end", "."]
    whole = encode(" Don't  stop,\ncafé 42;\tTHE end. ", add_special_tokens=False).ids
    if whole != [i for part in parts for i in encode(part, add_special_tokens=False).ids]:
        raise ValueError(f"{path} keeps white space, so texts cannot be encoded part by part")
    return definition


class PieceTable:
    """Ids of distinct parts seen by a worker, in one flat array.

    The table starts anew when it holds ``max_parts``, which bounds memory and changes no result.
    """

    def __init__(self, definition: str, max_parts: int = MAX_HELD_PARTS):
        settings = json.loads(definition)
        settings["truncation"] = settings["padding"] = None
        self.tokenizer = Tokenizer.from_str(json.dumps(settings))
        self.max_parts = max_parts
        self.reset()

    def reset(self) -> None:
        self.known: dict[int, int] = {}
        self.ids = np.zeros(1 << 16, np.uint32)
        self.bounds = np.zeros(1 << 14, np.int64)

    def codes(self, block: Block, words: Words) -> np.ndarray:
        """A row of the table for each word, adding the words it lacks."""
        if len(self.known) > self.max_parts:
            self.reset()
        encoded = pc.dictionary_encode(pa.array(words.hashes))
        which, distinct = encoded.indices.to_numpy(), encoded.dictionary.to_pylist()
        rows = [self.known.get(h, -1) for h in distinct]
        missing = [k for k, row in enumerate(rows) if row < 0]
        if missing:
            sample = np.zeros(len(distinct), np.int64)
            sample[which[::-1]] = np.arange(len(which) - 1, -1, -1)
            data = block.data.tobytes()
            at = sample[missing]
            parts = [data[a:b].decode("utf-8", "replace") for a, b in zip(words.starts[at].tolist(), words.ends[at].tolist())]
            self._add(parts)
            for k in missing:
                rows[k] = self.known[distinct[k]] = len(self.known)
        return np.asarray(rows, np.int64)[which]

    def _add(self, parts: list[str]) -> None:
        n, lists = len(self.known), [e.ids for e in self.tokenizer.encode_batch_fast(parts, add_special_tokens=False)]
        ends = self.bounds[n] + np.cumsum([len(x) for x in lists])
        while len(self.bounds) < n + len(lists) + 1:
            self.bounds = np.concatenate([self.bounds, np.zeros_like(self.bounds)])
        while len(self.ids) < ends[-1]:
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[self.bounds[n]: ends[-1]] = [i for x in lists for i in x]
        self.bounds[n + 1: n + len(lists) + 1] = ends


@lru_cache(maxsize=2)
def piece_table(definition: str) -> PieceTable:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return PieceTable(definition)


def split_parts(block: Block) -> Words:
    """Parts of each text that a tokenizer encodes independently of their neighbours.

    Case is folded in the hashes unless the block may hold names of special tokens, which are
    recognised in their exact case only.
    """
    rule = _PLAIN if b"<|" in block.data.tobytes() else _FOLDED
    return split_words(block, rule, _LETTERS, _MARKS)


def encode_texts(block: Block, table: PieceTable) -> tuple[np.ndarray, np.ndarray]:
    """All token ids of a block, and where each text's ids start."""
    words = split_parts(block)
    if not len(words.hashes):
        return np.zeros(0, np.uint32), np.zeros(len(block) + 1, np.int64)
    codes = table.codes(block, words)
    begins = table.bounds[codes]
    lengths = table.bounds[codes + 1] - begins
    total = np.concatenate([[0], np.cumsum(lengths)])
    ids = table.ids[np.repeat(begins - total[:-1], lengths) + np.arange(total[-1])]
    return ids, total[words.first]
