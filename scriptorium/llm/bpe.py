"""Byte-pair encoding of texts by walking the trie of their distinct words.

A byte-pair encoding has a local test: a sequence of tokens is the encoding of
its text exactly if every two neighbours are that of theirs.  So the encoding of
a word's beginning is that of a shorter beginning plus one last token, the one
that fits behind the shorter one's last token.  Distinct words are put in a trie
and visited depth first; each node's encoding is found once from those above it
and serves all words that go on from there.

Works for tokenizer files of the kind that lower-cases text, drops white space
and marks word ends with a suffix.
"""

from __future__ import annotations

import json
import re
import unicodedata
from array import array
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

# Words, token pairs and endings that a task remembers, the longest such word, and characters of text that it takes at once.
MOST_KNOWN = 250_000
LONGEST_KNOWN = 100
BATCH_CHARS = 1 << 19
# Lists of token ids that are decoded at once.
DECODED_ROWS = 100


def byte_letters() -> list[str]:
    """The visible character that stands for each byte in the vocabulary:
    itself if printable, else the next free one from U+0100."""
    free = iter(range(256, 512))
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return [chr(b if b in shown else next(free)) for b in range(256)]


def ascii_search(pattern: str) -> re.Pattern | regex.Pattern:
    """A search that finds the same in ASCII text as ``pattern`` does, by the
    standard module if it can, which is faster."""
    ranges = {r"\p{L}": "a-zA-Z", r"\p{N}": "0-9"}

    def plain(found: re.Match) -> str:
        part = found[0]
        if part in ranges:
            return f"[{ranges[part]}]"
        for name, letters in ranges.items():
            part = part.replace(name, letters)
        return part

    try:
        return re.compile(re.sub(r"\[(?:\\.|[^]\\])+\]|\\p\{[LN]\}", plain, pattern), re.ASCII)
    except re.error:
        return regex.compile(pattern)


class Tokens:
    """The tokens of a tokenizer file's ``content``, by their ids."""

    def __init__(self, content: str):
        parts = json.loads(content)
        self.end = parts["model"]["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.by_id = {i: t for t, i in [*parts["model"]["vocab"].items(), *self.special.items()]}

    def spelled(self, ids: Column) -> Column:
        """A list's tokens as the vocabulary spells them, joined by spaces.  Spark
        looks them up itself, which takes no Python worker."""
        by_position = [self.by_id.get(i) or None for i in range(max(self.by_id, default=-1) + 1)]
        tokens = F.from_json(F.lit(json.dumps(by_position)), "array<string>")
        return F.coalesce(F.array_join(F.transform(ids, lambda i: F.get(tokens, i)), " "), F.lit(""))

    def readable(self, ids: Iterable[int]) -> str:
        """The words that the tokens make up, and special tokens, joined by spaces."""
        bytes_of = {ord(letter): b for b, letter in enumerate(byte_letters())}
        spelled = "".join(t + self.end * (t in self.special) for t in map(self.by_id.get, ids) if t)
        words = [
            w if w in self.special else w.translate(bytes_of).encode("latin-1").decode(errors="replace")
            for w in spelled.split(self.end)
        ]
        return " ".join(words).strip()

    def readable_texts(self, lists: pa.ListArray) -> pa.Array:
        """Each list's words, as ``readable`` puts them."""
        return pa.array((self.readable(ids.values.to_numpy().tolist() if ids.is_valid else ()) for ids in lists), pa.string())


class Encoder:
    """Encodes texts with the merges of a tokenizer file's ``content``."""

    def __init__(self, content: str):
        parts = json.loads(content)
        model = parts["model"]
        self.end = model["end_of_word_suffix"]
        self.ids = model["vocab"]
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        pattern = next(p["pattern"]["Regex"] for p in parts["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(pattern)
        self.ascii_words = ascii_search(pattern)
        self.cuts = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.ranks = {}  # of merges, by the two tokens
        self.halves = {}  # of merged tokens: when they form, and from what
        for rank, (left, right) in enumerate(model["merges"]):
            left, right, whole = self.ids[left], self.ids[right], self.ids[left + right]
            self.ranks[left, right] = rank
            self.halves.setdefault(whole, (rank, left, right))
        # The lengths of tokens of more than three letters, by the last three.
        self.lengths: dict[str, set[int]] = {}
        for token in self.ids:
            bare = token.removesuffix(self.end)
            if len(bare) > 3:
                self.lengths.setdefault(bare[-3:] + token[len(bare):], set()).add(len(bare))
        self.endings: dict[str, list[tuple[int, int | None]]] = {}
        self.table = dict(enumerate(byte_letters()))
        self.fits: dict[int, bool] = {}  # by both tokens in one number
        self.known: dict[str, bytes] = {}  # token ids as 32-bit numbers, which take little memory

    def normal(self, text: str) -> str:
        """The text as words are found in it."""
        if not text.isascii():
            # Letters are lower-cased one by one, a final sigma like any other.
            text = unicodedata.normalize("NFC", text).replace("\u03a3", "\u03c3")
        return text.lower()

    def neighbours(self, left: int, right: int) -> bool:
        """Whether encoding the two tokens' text gives these two again.

        Merges are undone from the last one back; the pair breaks if one across
        the gap would have come first.
        """
        pair = left << 32 | right
        before, good = len(self.ranks), True
        base = (-1, 0, 0)
        while True:
            if self.ranks.get((left, right), before) < before:
                good = False
                break
            (rank_left, _, inner_left), (rank_right, inner_right, _) = self.halves.get(left, base), self.halves.get(right, base)
            if rank_left < 0 and rank_right < 0:
                break
            if rank_left > rank_right:
                before, left = rank_left, inner_left
            else:  # of equal merges, the one further left comes first
                before, right = rank_right + 1, inner_right
        self.fits[pair] = good
        return good

    def tokens_ending(self, letters: str, suffix: str) -> list[tuple[int, int | None]]:
        """Lengths that a token can have whose last three letters, or all, are
        ``letters``, longest first, and the token itself if these are all of it."""
        longer = sorted(self.lengths.get(letters + suffix, ()), reverse=True)
        whole = ((n, self.ids.get(letters[-n:] + suffix)) for n in range(len(letters), 0, -1))
        found = [*((n, None) for n in longer), *((n, token) for n, token in whole if token is not None)]
        self.endings[letters + suffix] = found
        return found

    def last_token(self, path: list[int | None], starts: list[int], word: str, end: int, suffix: str = "") -> tuple[int, int]:
        """The last token of ``word[:end]`` and where it starts.  Those of the
        word's shorter beginnings are kept in ``path`` and ``starts``, once needed."""
        fits = self.fits
        letters = word[end - 3 if end > 3 else 0 : end]
        for length, token in self.endings.get(letters + suffix) or self.tokens_ending(letters, suffix):
            start = end - length
            if token is None:
                token = self.ids.get(word[start:end] + suffix) if start >= 0 else None
                if token is None:
                    continue
            if start:
                left = path[start]
                if left is None:
                    left, starts[start] = self.last_token(path, starts, word, start)
                    path[start] = left
                good = fits.get(left << 32 | token)
                if not (self.neighbours(left, token) if good is None else good):
                    continue
            return token, start
        raise ValueError(f"no token ends {word[:end]!r}")

    def learn(self, words: set[str]) -> None:
        """Encode new words: in sorted order they are the trie's nodes, depth
        first, and ``path`` holds the last tokens of those from the root to the
        present one, as far as a word has needed them.  Where each starts leads
        back to the token before it."""
        path, starts, previous = [None], [0], ""
        for letters in sorted(words):
            word = self.spelled(letters)
            shared = 0
            for a, b in zip(previous, word):
                if a != b:
                    break
                shared += 1
            kept = min(shared + 1, len(path))
            path[kept:] = starts[kept:] = [None] * (len(word) - kept)
            if len(word) > LONGEST_KNOWN:  # each beginning in turn, so that calls don't nest deeply
                for end in range(kept, len(word)):
                    path[end], starts[end] = self.last_token(path, starts, word, end)
            token, start = self.last_token(path, starts, word, len(word), self.end)
            found = [token]
            while start:
                found.append(path[start])
                start = starts[start]
            self.known[letters] = array("i", reversed(found)).tobytes()
            previous = word

    def spelled(self, word: str) -> str:
        """A word's bytes, each as its visible character."""
        return word if word.isascii() and word.isprintable() else word.encode().decode("latin-1").translate(self.table)

    def pieces(self, text: str) -> Iterator[tuple[int | None, list[str]]]:
        """A text's special tokens, and the words of what lies between them."""
        for part in self.cuts.split(text) if self.cuts and "<" in text else [text]:
            if part in self.special:
                yield self.special[part], []
            elif part:
                yield None, (self.ascii_words if part.isascii() else self.words).findall(self.normal(part))

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The token ids of each whole text; none for null."""
        split = [list(self.pieces(t or "")) for t in texts]
        new = {w for parts in split for _, words in parts for w in words}
        for memory in (self.fits, self.endings):
            if len(memory) > MOST_KNOWN:
                memory.clear()
        if len(self.known) > MOST_KNOWN:  # words in use are likely to come again
            self.known = {w: self.known[w] for w in new.intersection(self.known)}
        self.learn(new.difference(self.known))
        known = self.known
        found = [
            np.frombuffer(b"".join(chain.from_iterable(
                [array("i", [special]).tobytes()] if special is not None else map(known.__getitem__, words)
                for special, words in parts
            )), np.int32)
            for parts in split
        ]
        for word in new:
            if len(word) > LONGEST_KNOWN:
                del known[word]
        return found


def slices(texts: pa.Array) -> Iterator[list[str | None]]:
    """The texts in order, about BATCH_CHARS characters at a time."""
    held, size = [], 0
    for text in texts:
        held.append(text.as_py())
        size += len(held[-1] or "")
        if size >= BATCH_CHARS:
            yield held
            held, size = [], 0
    if held:
        yield held


def add_token_ids(docs: DataFrame, tokenizer: str, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of each whole text, as the tokenizer file at
    path ``tokenizer`` gives them without added special tokens.  Special tokens
    that a text spells out count as such.  Null and empty texts have none.

    The file is read here and sent along, so executors need no copy.
    """
    with open(tokenizer, encoding="utf-8") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.arrow_udf(ArrayType(IntegerType()))
    def encode(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(content.value)
        # A slice at a time, so that neither side holds the tokens of a whole batch.
        for ids in (encoder.encode(some) for texts in parts for some in slices(texts)):
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            yield pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int32), *ids])))
        pa.default_memory_pool().release_unused()

    return docs.withColumn(ids_col, encode(F.col(text_col)))


def add_decoded(docs: DataFrame, tokenizer: str, ids_col: str = "token_ids", text_col: str = "decoded",
                readable: bool = False) -> DataFrame:
    """``docs`` with the text of each list of token ids.

    Tokens stand as the vocabulary spells them, word ends included, joined by
    spaces; ids that it doesn't have are left out.  With ``readable``, words are
    put together again and joined by spaces instead, special tokens among them.
    No ids, or null, give an empty text.
    """
    with open(tokenizer, encoding="utf-8") as file:
        content = file.read()
    if not readable:
        return docs.withColumn(text_col, Tokens(content).spelled(F.col(ids_col)))
    content = docs.sparkSession.sparkContext.broadcast(content)

    @F.arrow_udf("string")
    def decode(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = Tokens(content.value)
        for lists in (held.slice(i, DECODED_ROWS) for held in parts for i in range(0, len(held), DECODED_ROWS)):
            yield tokens.readable_texts(lists)
        pa.default_memory_pool().release_unused()

    return docs.withColumn(text_col, decode(F.col(ids_col)))
