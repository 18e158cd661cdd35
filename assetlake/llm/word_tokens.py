"""BPE encoding by speculation and verification, and decoding.

A word's tokens are first guessed: the longest token that fits, again and
again.  A guess is right exactly if each token is what merging makes of its
own characters and each adjacent pair is what merging makes of the two
together, so all pairs of a batch are looked up at once in the pairs already
judged.  Only words with a failing pair go through the merges one by one.

Defined results: NULL and empty texts have no tokens; rows with equal texts
have equal tokens.
"""

from __future__ import annotations

import functools
import hashlib
import json
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assetlake.llm.byte_tokens import byte_alphabet


class WordBpe:
    """A vocabulary whose tokens carry an end-of-word mark.

    ``vocabulary`` is the text of a ``tokenizers`` JSON file with a BPE model.
    """

    ALONE = 0xFFFFFFFF

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        #: Merges a whole word, written without its end mark.
        self.merge_word = Tokenizer.from_str(vocabulary).model.tokenize
        model = json.loads(vocabulary)["model"]
        self.end = model["end_of_word_suffix"]
        self.ids: dict[str, int] = model["vocab"]
        self.tokens = {number: token for token, number in self.ids.items()}
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.ranks = {(a, b): rank for rank, (a, b) in enumerate(merges)}
        self.longest = max(map(len, self.ids))
        #: Pairs of ids judged so far, sorted, and which may stand side by side.
        self.judged, self.right = np.empty(0, np.int64), np.empty(0, bool)

    def merged(self, parts: list[str]) -> list[str]:
        """Merge exactly: the earliest merge first, leftmost first."""
        parts, rank_of, never = list(parts), self.ranks.get, len(self.ranks)
        ranks = [rank_of(pair, never) for pair in zip(parts, parts[1:])]
        while ranks and (least := min(ranks)) < never:
            at = ranks.index(least)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del ranks[at]
            if at:
                ranks[at - 1] = rank_of((parts[at - 1], parts[at]), never)
            if at < len(ranks):
                ranks[at] = rank_of((parts[at], parts[at + 1]), never)
        return parts

    def characters(self, word: str) -> list[str]:
        """A word's or token's characters, the last one with the end mark if it has one."""
        if word.endswith(self.end) and len(word) > len(self.end):
            return [*word[: -len(self.end) - 1], word[-len(self.end) - 1 :]]
        return list(word)

    def guess(self, word: str) -> list[int]:
        """Longest tokens from left to right; ``word`` ends with the end mark."""
        found, at, ids = [], 0, self.ids
        last = len(word) - len(self.end)
        while at < last:
            if word[at:] in ids:
                found.append(ids[word[at:]])
                break
            end = min(last - 1, at + self.longest)
            while word[at:end] not in ids:
                end -= 1
            found.append(ids[word[at:end]])
            at = end
        return found

    def _judge(self, codes: np.ndarray) -> None:
        """Merge the characters of new pairs, or of tokens that stand ``ALONE``."""
        verdicts = []
        for code in codes.tolist():
            guess = [self.tokens[i] for i in (code >> 32, code & self.ALONE) if i != self.ALONE]
            verdicts.append(self.merged([c for token in guess for c in self.characters(token)]) == guess)
        codes, verdicts = np.append(self.judged, codes), np.append(self.right, np.array(verdicts, dtype=bool))
        order = np.argsort(codes)
        self.judged, self.right = codes[order], verdicts[order]

    def encode(self, words: list[str]) -> list[list[int]]:
        """Ids of words given with their end marks."""
        guesses = [self.guess(word) for word in words]
        sizes = np.array([len(g) for g in guesses])
        flat = np.fromiter((i for g in guesses for i in g), np.int64, sizes.sum())
        word_of = np.repeat(np.arange(len(words)), sizes)
        following = np.append(flat[1:], self.ALONE)
        following[np.cumsum(sizes) - 1] = self.ALONE
        asked = (following != self.ALONE) | (sizes[word_of] == 1)
        codes, word_of = (flat << 32 | following)[asked], word_of[asked]
        self._judge(np.setdiff1d(codes, self.judged))
        for number in np.unique(word_of[~self.right[np.searchsorted(self.judged, codes)]]):
            guesses[number] = [token.id for token in self.merge_word(words[number].removesuffix(self.end))]
        return guesses


class WordTokenizer:
    """Encodes texts word by word and remembers what it has encoded."""

    #: Remembered pieces of text; beyond it they are forgotten and learned anew.
    MOST = 400_000
    #: Characters of text whose new words are encoded together.
    BLOCK = 1_000_000
    #: How the vocabulary splits text whose characters are all below U+0250,
    #: where versions of Unicode agree; other pieces are split by its own code.
    SPLIT = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_²³¹¼½¾]+|[\d²³¹¼½¾]|(?:[^\w\s]|_)+")
    COMMON = re.compile(r"[\x21-\x7e\xa1-\u024f]*")
    #: White space to Python's ``split`` but not to the vocabulary's.
    SEPARATORS = re.compile(r"[\x1c-\x1f]")

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        self.bpe = WordBpe(vocabulary)
        described = Tokenizer.from_str(vocabulary)
        self.normalize, self.split = described.normalizer.normalize_str, described.pre_tokenizer.pre_tokenize_str
        self.alphabet = {byte: char for char, byte in byte_alphabet().items()}
        special = {t["content"]: t["id"] for t in json.loads(vocabulary)["added_tokens"]}
        self.special = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        self.special_ids = special
        #: Per piece: number of tokens, ids as decimal text, tokens as text.
        self.seen: dict[str, tuple[int, str, str]] = {}

    def pieces(self, text: str) -> list[str]:
        """Parts of a text between white space, special tokens on their own."""
        if self.special and "<" in text and self.special.search(text):
            return [p for part in self.special.split(text) for p in ([part] if part in self.special_ids else self._spaced(part))]
        return self._spaced(text)

    def _spaced(self, text: str) -> list[str]:
        if self.SEPARATORS.search(text):
            return [p for p in re.split(r"[^\S\x1c-\x1f]+", text) if p]
        return text.split()

    def words(self, piece: str) -> list[str]:
        """A piece's words, written in the vocabulary's characters for bytes."""
        piece = piece.lower() if piece.isascii() else self.normalize(piece)
        if not self.COMMON.fullmatch(piece):
            return [word for word, _ in self.split(piece)]
        return ["".join([self.alphabet[b] for b in word.encode()]) for word in self.SPLIT.findall(piece)]

    def learn(self, pieces: set[str]) -> None:
        """Encode pieces not seen yet, all of their words at once."""
        new = [p for p in pieces if p not in self.seen]
        words_of, words = [], {}
        for piece in new:
            found = [] if piece in self.special_ids else self.words(piece)
            words_of.append([words.setdefault(word + self.bpe.end, len(words)) for word in found])
        encoded = self.bpe.encode(list(words)) if words else []
        for piece, own in zip(new, words_of):
            ids = [self.special_ids[piece]] if piece in self.special_ids else [i for word in own for i in encoded[word]]
            tokens = [piece] if piece in self.special_ids else [self.bpe.tokens[i] for i in ids]
            self.seen[piece] = len(ids), " ".join(map(str, ids)), " ".join(tokens)

    def encode(self, texts: list[str]) -> Iterator[tuple[int, str, str]]:
        """Number of tokens, ids as decimal text and decoded text, per text."""
        held, size = [], 0
        for number, text in enumerate(texts, 1):
            held.append(self.pieces(text))
            size += len(text)
            if size > self.BLOCK or number == len(texts):
                if len(self.seen) > self.MOST:
                    self.seen.clear()
                self.learn(set().union(*held))
                for pieces in held:
                    found = [f for f in map(self.seen.__getitem__, pieces) if f[0]]
                    yield sum([f[0] for f in found]), " ".join([f[1] for f in found]), " ".join([f[2] for f in found])
                held, size = [], 0


@functools.lru_cache(maxsize=1)
def tokenizer_of(vocabulary: str) -> WordTokenizer:
    """One tokenizer per worker process, so that tasks share what it remembers."""
    return WordTokenizer(vocabulary)


def encode_and_decode(docs: DataFrame, vocabulary: str, text_col: str = "text", result_col: str = "encoded", with_ids: bool = True) -> DataFrame:
    """Add ``result_col``: the number of tokens, SHA-256 of the ids in decimal
    and of the text decoded from them, and the ids themselves if wanted."""

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_ids)
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tokenizer = tokenizer_of(vocabulary)
        for texts in batches:
            rows = []
            for count, ids, decoded in tokenizer.encode([t or "" for t in texts]):
                row = (count, hashlib.sha256(ids.encode()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest())
                rows.append((*row, np.array(ids.split(), dtype=np.int32)) if with_ids else row)
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"] + ["ids"] * with_ids)

    return docs.withColumn(result_col, encoded(F.col(text_col)))
