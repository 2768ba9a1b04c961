"""Token ids, and token counts that follow edits without encoding a document anew."""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pennant.llm.arrow import declared, map_rows

# How the vocabulary's pre-tokenizer splits text.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_CHARS = 256


def tokenizer_dir(path: str | None = None) -> str:
    """`path`, or the folder that the environment variable TOKENIZER_DIR names."""
    return path or os.environ["TOKENIZER_DIR"]


class Encoder:
    """Ids of the byte-level vocabulary `byte_bpe_50k` in a folder.

    Ids come from the rank file, which holds the vocabulary of the JSON file and encodes several
    times as fast; texts with a special token's string go through the JSON file's own encoder.
    """

    def __init__(self, folder: str) -> None:
        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        self._plain = tiktoken.Encoding("byte_bpe_50k", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._full = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
        self._special = [t.content for t in self._full.get_added_tokens_decoder().values()]

    def ids(self, text: str | None) -> list[int]:
        """The text's ids; none for NULL."""
        if text and any(s in text for s in self._special):
            return self._full.encode(text, add_special_tokens=False).ids
        return self._plain.encode_ordinary(text or "")

    def count(self, text: str) -> int:
        return len(self.ids(text))


@lru_cache(maxsize=2)
def encoder(folder: str) -> Encoder:
    """One encoder for each Python worker."""
    return Encoder(folder)


def leaves(text: str, target: int = LEAF_CHARS) -> list[str]:
    """Cut a text into leaves of about `target` characters where no token can cross.

    Such a place lies between a visible character and white space; text without one stays whole.
    """
    out, start, size = [], 0, len(text)
    while size - start > target:
        cut = start + target
        while cut < size and not (text[cut].isspace() and not text[cut - 1].isspace()):
            cut += 1
        out.append(text[start:cut])
        start = cut
    return [*out, text[start:]] if start < size or not out else out


class CountTree:
    """Segment tree over a text's leaves: each node holds the characters and tokens below it."""

    def __init__(self, chars: list[int], tokens: list[int]) -> None:
        self.base = 1 << max(0, len(chars) - 1).bit_length()
        self.used = len(chars)
        self.chars, self.tokens = [0] * (2 * self.base), [0] * (2 * self.base)
        self.chars[self.base : self.base + self.used] = chars
        self.tokens[self.base : self.base + self.used] = tokens
        for i in range(self.base - 1, 0, -1):
            self._sum(i)

    def _sum(self, i: int) -> None:
        self.chars[i] = self.chars[2 * i] + self.chars[2 * i + 1]
        self.tokens[i] = self.tokens[2 * i] + self.tokens[2 * i + 1]

    def find(self, position: int) -> tuple[int, int]:
        """The leaf that holds the character at `position`, and where that leaf starts."""
        node, start = 1, 0
        while node < self.base:
            node *= 2
            if position - start >= self.chars[node]:
                start += self.chars[node]
                node += 1
        return node - self.base, start

    def put(self, leaf: int, chars: int, tokens: int) -> None:
        i = self.base + leaf
        self.chars[i], self.tokens[i] = chars, tokens
        while i > 1:
            i //= 2
            self._sum(i)

    def edit(self, text: str, start: int, length: int, insert: str, count) -> tuple[str, int]:
        """Replace `length` characters at `start`; returns the new text and how many were encoded.

        Re-encodes from the leaf of the character before the edit to the leaf of the one after it,
        since both neighbours may now share a token with the new text.
        """
        size = len(text)
        start = min(max(start, 0), size)
        end = min(start + max(length, 0), size)
        edited = text[:start] + insert + text[end:]
        if not size:
            self.put(0, len(insert), count(insert) if insert else 0)
            return edited, len(insert)
        first, begin = self.find(min(max(start - 1, 0), size - 1))
        last, last_begin = self.find(min(end, size - 1))
        stop = last_begin + self.chars[self.base + last] + len(insert) - (end - start)
        parts = leaves(edited[begin:stop])
        slots = last - first + 1
        if len(parts) > slots:
            parts = [*parts[: slots - 1], "".join(parts[slots - 1 :])]
        for i in range(slots):
            part = parts[i] if i < len(parts) else ""
            self.put(first + i, len(part), count(part) if part else 0)
        return edited, stop - begin


def count_tokens(docs: DataFrame, folder: str | None = None, id_col: str = "doc_id", text_col: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """Token count of every text, with the leaves that later edits start from.

    Returns `doc_id`, `text`, `n_tokens`, `leaf_chars` and `leaf_tokens`, and the columns named in
    `keep`. NULL and empty texts have no tokens and one empty leaf.
    """
    path = tokenizer_dir(folder)

    def count(ids: list, texts: list, *kept: list) -> list[list]:
        parts = [leaves(t or "") for t in texts]
        tokens = [[encoder(path).count(p) for p in ps] for ps in parts]
        return [ids, texts, [sum(t) for t in tokens], [[len(p) for p in ps] for ps in parts], tokens, *kept]

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), *keep)
    return map_rows(rows, f"doc_id long, text string, n_tokens long, leaf_chars array<int>, leaf_tokens array<int>{declared(rows, keep)}", count)


def recount(counted: DataFrame, edits_col: str = "edits", folder: str | None = None) -> DataFrame:
    """Apply each row's edits in order and update its token count.

    `counted` comes from `count_tokens` with a column of edits kept: an array of (start, length,
    insert), which replaces `length` characters at `start`. Places beyond the text mean its end;
    NULL edits change nothing. Returns `doc_id`, `text` (edited), `n_tokens` before, `edited_tokens`
    after, `encoded_chars` (how much was encoded anew) and the new leaves.
    """
    path = tokenizer_dir(folder)

    def apply(ids: list, texts: list, before: list, chars: list, tokens: list, edits: list) -> list[list]:
        out = []
        for text, c, t, changes in zip(texts, chars, tokens, edits, strict=True):
            tree, encoded = CountTree(c, t), 0
            for e in changes or []:
                if e is not None:
                    text, n = tree.edit(text or "", e["start"] or 0, e["length"] or 0, e["insert"] or "", encoder(path).count)
                    encoded += n
            low, high = tree.base, tree.base + tree.used
            out.append((text, tree.tokens[1], encoded, tree.chars[low:high], tree.tokens[low:high]))
        text, after, encoded, c, t = map(list, zip(*out, strict=True))
        return [ids, text, before, after, encoded, c, t]

    rows = counted.select("doc_id", "text", "n_tokens", "leaf_chars", "leaf_tokens", edits_col)
    schema = "doc_id long, text string, n_tokens long, edited_tokens long, encoded_chars long, leaf_chars array<int>, leaf_tokens array<int>"
    return map_rows(rows, schema, apply)
