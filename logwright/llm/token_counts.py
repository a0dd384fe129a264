"""Token counts of a word-end BPE vocabulary from a compiled finite-state transducer.

BPE looks like a global rewriting of a word, but its result is the only split into tokens
in which every neighbouring pair would stay apart if merged alone.  So the tokens of a
prefix follow from those of shorter prefixes, and a deterministic transducer can read a
word symbol by symbol.  Its state holds the prefixes at which a token may still be under
way; each transition carries by how much the number of tokens changes.  States are
compiled when first reached and kept.

A text is cut into chunks at fixed positions.  White space resets the transducer, so the
state map of a chunk is its count between the first and the last white space, with the
open ends left as symbols to run on from any state.  Such maps compose associatively and
are combined pairwise, level by level.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logwright.llm.held import held
from logwright.llm.words import slices

CHUNK = 1 << 15
WORD_END = "</w>"
_SPACE = " \t\n\v\f\r"
#: Latin letters that normalising only lower-cases, and the visible ASCII characters.
_LETTERS = "a-zA-ZÀ-ÖØ-öø-įı-ſ"
_PLAIN = re.compile(f"[!-~{_LETTERS}]+")
_PIECE = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTERS}]+|[0-9]|[^0-9{_LETTERS}]+")
_SYMBOLS = str.maketrans({c: "".join(
    # Bytes show as themselves where Latin-1 has a visible character, else from 256 on in order.
    chr(b) if 0xA1 <= b != 0xAD else chr(256 + 33 + b - 0x7F if b != 0xAD else 323) for b in c.encode()
) for c in map(chr, range(0xC0, 0x180))})


class Transducer:
    """Counts the tokens of a pre-token, given as its byte symbols."""

    MOST_STATES = 1 << 20

    def __init__(self, vocabulary: set[str], merges: list[tuple[str, str]]):
        self.vocabulary = vocabulary
        self.ranks = {tuple(m): i for i, m in enumerate(merges)}
        # Beginnings of tokens, beyond which a longer token may still follow.
        self.begun = {t[:i] for t in vocabulary for i in range(1, len(t.removesuffix(WORD_END)))}
        self.begun |= {t.removesuffix(WORD_END) for t in vocabulary if t.endswith(WORD_END)}
        self.apart = lru_cache(maxsize=1 << 20)(self._apart)
        self._reset()

    def _reset(self):
        # A state is a set of (symbols since a prefix, last token of the prefix, its count less the current one).
        self.states = [(("", None, 0),)]
        self.numbers = {self.states[0]: 0}
        self.moves: list[dict[str, tuple[int, int]]] = [{}]

    def _merged(self, symbols: list[str]) -> list[str]:
        rank, never = self.ranks.get, 1 << 40
        ranks = [rank(p, never) for p in zip(symbols, symbols[1:])]
        while ranks and (least := min(ranks)) < never:
            i = ranks.index(least)
            symbols[i] += symbols.pop(i + 1)
            del ranks[i]
            if i < len(ranks):
                ranks[i] = rank((symbols[i], symbols[i + 1]), never)
            if i:
                ranks[i - 1] = rank((symbols[i - 1], symbols[i]), never)
        return symbols

    def _apart(self, left: str, right: str) -> bool:
        """Whether two neighbouring tokens stay apart when their symbols are merged together."""
        last = [right.removesuffix(WORD_END)[-1] + WORD_END] if right.endswith(WORD_END) else []
        symbols = [*left, *(right.removesuffix(WORD_END)[:-1] if last else right), *last]
        return self._merged(symbols) == [left, right]

    def _move(self, state: int, symbol: str) -> tuple[int, int]:
        """Compile the transition of a state on a symbol: next state and change of the count."""
        ends = symbol.endswith(WORD_END)
        token = change = None
        for since, last, behind in self.states[state]:
            whole = since + symbol
            if whole in self.vocabulary and (last is None or self.apart(last, whole)):
                token, change = whole, behind + 1
                break
        if token is None:
            raise ValueError(f"the vocabulary has no token for {symbol!r}")
        if ends:
            move = (0, change)
        else:
            following = [(w, last, behind - change) for since, last, behind in self.states[state] if (w := since + symbol) in self.begun]
            following = (*following, ("", token, 0))
            if following not in self.numbers:
                self.numbers[following] = len(self.states)
                self.states.append(following)
                self.moves.append({})
            move = (self.numbers[following], change)
        self.moves[state][symbol] = move
        return move

    def count(self, piece: str) -> int:
        if len(self.states) > self.MOST_STATES:
            self._reset()
        state = total = 0
        moves = self.moves
        for symbol in piece[:-1]:
            try:
                state, change = moves[state][symbol]
            except KeyError:
                state, change = self._move(state, symbol)
            total += change
        symbol = piece[-1] + WORD_END
        return total + (moves[state].get(symbol) or self._move(state, symbol))[1]


class ChunkMap(NamedTuple):
    """What a chunk adds: open text before its first white space, count, open text after its last.

    ``tail`` is None if the chunk has no white space, so that ``head`` is all of it.
    """

    head: str
    count: int
    tail: str | None


class TokenCounter:
    def __init__(self, definition: str):
        model = json.loads(definition)
        tokenizer = Tokenizer.from_str(definition)
        self.normalise = tokenizer.normalizer.normalize_str
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str
        special = [re.escape(t["content"]) for t in model["added_tokens"]]
        self.special = re.compile("|".join(special) or r"(?!)")
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["model"]["merges"]]
        self.transducer = Transducer(set(model["model"]["vocab"]), merges)
        self.word = lru_cache(maxsize=1 << 20)(self._word)

    def _word(self, word: str) -> int:
        """Tokens of text without white space; each string of a special token counts as one."""
        if word.isascii() and word.isalpha():
            return self.transducer.count(word.lower())
        if _PLAIN.fullmatch(word) and not self.special.search(word):
            return sum(self.transducer.count(p.translate(_SYMBOLS)) for p in _PIECE.findall(word.lower()))
        parts = self.special.split(word)
        pieces = [piece for part in parts if part for piece, _ in self.split(self.normalise(part))]
        return len(parts) - 1 + sum(map(self.transducer.count, pieces))

    def compose(self, a: ChunkMap, b: ChunkMap) -> ChunkMap:
        if a.tail is None:
            return ChunkMap(a.head + b.head, b.count, b.tail)
        if b.tail is None:
            return ChunkMap(a.head, a.count, a.tail + b.head)
        return ChunkMap(a.head, a.count + self.word(a.tail + b.head) + b.count, b.tail)

    def total(self, maps: list[ChunkMap]) -> int:
        while len(maps) > 1:
            maps = [self.compose(*maps[i : i + 2]) if i + 1 < len(maps) else maps[i] for i in range(0, len(maps), 2)]
        return self.word(maps[0].head) + maps[0].count + self.word(maps[0].tail or "")

    def count(self, texts: list[str], chunk: int = CHUNK) -> list[int]:
        """Tokens of each text; the words of all chunks are looked up once each."""
        heads, inner, tails, first = [], [], [], [0]
        for text in texts:
            for i in range(0, max(1, len(text)), chunk):
                piece = text[i : i + chunk]
                start = next((k for k, c in enumerate(piece) if c in _SPACE), None)
                stop = start if start is None else 1 + max(map(piece.rfind, _SPACE))
                heads.append(piece[:start])
                inner.append("" if start is None else piece[start:stop])
                tails.append(None if start is None else piece[stop:])
            first.append(len(heads))
        words = pc.ascii_split_whitespace(pa.array(inner, pa.large_string()))
        at = words.offsets.to_numpy()
        words = words.flatten().dictionary_encode()
        each = np.array([self.word(w) for w in words.dictionary.to_pylist()], dtype=np.int64)
        # White space at a chunk's edges gives empty words, which have no tokens.
        sums = np.append(0, np.cumsum(each[words.indices.to_numpy()] if len(words) else np.zeros(0, np.int64)))
        counts = (sums[at[1:]] - sums[at[:-1]]).tolist()
        maps = list(map(ChunkMap, heads, counts, tails))
        return [self.total(maps[a:b]) for a, b in zip(first, first[1:])]


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_tokens``, the number of tokens of ``text``, replacing a column of that name.

    ``tokenizer_path`` is a tokenizer definition in JSON: a BPE model with word ends whose
    pre-tokens never hold white space.  Null and empty texts have no tokens.
    """
    spark = docs.sparkSession
    definition = spark.read.text(tokenizer_path, wholetext=True).first()[0]
    shared = spark.sparkContext.broadcast(definition)

    def scan(batches):
        counter = held(TokenCounter, shared)
        for batch in slices(batches):
            counts = counter.count([t or "" for t in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(counts, pa.int64())], names=[*batch.schema.names, "n_tokens"])

    docs = docs.drop("n_tokens")
    return docs.mapInArrow(scan, docs.withColumn("n_tokens", F.lit(None).cast("long")).schema)
