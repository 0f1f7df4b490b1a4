"""Byte-pair merges compiled into a finite-state transducer.

Byte-pair encoding repeatedly joins the adjacent pair of tokens with the lowest
rank. Run that way it needs the whole word and many passes over it. One pass
from left to right gives the same result, because a sequence of tokens is the
encoding of its text exactly when no merge crosses the border of two neighbours:

* A state holds the places where a later token may still begin. For each it
  keeps the bytes read since (a node of the vocabulary's prefix tree) and the
  last token of the text before that place.
* Reading a byte moves every place down the tree. Exactly one token ends there
  that may follow its predecessor: the last token of the text read so far.
* A place lives for at most the longest token of the vocabulary, so what lies
  before all places is settled after bounded lookahead.

States are built when a text first reaches them and are kept for later texts.
``TokenTransducer`` gives token ids. ``CountTransducer`` gives only their
number, which its transitions carry.
"""

from __future__ import annotations

import base64
import json
from array import array
from functools import lru_cache
from itertools import chain

import regex

# How the byte-level tokenizers cut a text into pieces that are encoded one by one.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
                 r"| ?[^\p{White_Space}\p{L}\p{N}]+"
                 r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")

NEVER = 1 << 60
ROOT = 0
BITS = 20  # of a tree node, and of a token, in the number that stands for a place
MASK = (1 << BITS) - 1
MAX_STATES = 200_000
MAX_PIECES = 400_000
LONG_PIECE = 100
SETTLE_EVERY = 4096


def byte_symbols() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class MergeRules:
    """A vocabulary with the rank at which each pair of its tokens is joined."""

    def __init__(self, ids: dict[bytes, int], pair_ranks: dict[int, int], whole_pieces: bool):
        self.ids = ids
        self.pair_ranks = pair_ranks  # by left token << BITS | right token
        self.whole_pieces = whole_pieces  # a piece that is a token needs no merges
        self.text = {token: text for text, token in ids.items()}
        self.fits = lru_cache(1 << 17)(self._fits)
        self.right_edge = lru_cache(1 << 14)(lambda token: self._edge(token, 1))
        self.left_edge = lru_cache(1 << 14)(lambda token: self._edge(token, 0))
        self.halves = lru_cache(None)(self._halves)
        self.children: dict[int, int] = {}
        self.token_at: dict[int, int] = {}
        self.depth = [0]
        self.inner: set[int] = set()
        for text, token in ids.items():
            node = ROOT
            for depth, byte in enumerate(text, 1):
                self.inner.add(node)
                key = node << 8 | byte
                node = self.children.get(key, 0)
                if not node:
                    node = self.children[key] = len(self.depth)
                    self.depth.append(depth)
            self.token_at[node] = token

    def _halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose join makes ``token``; None for a byte or if merges never make it."""
        parts = [self.ids[bytes([b])] for b in self.text[token]]
        while len(parts) > 1:
            ranks = [self.pair_ranks.get(a << BITS | b, NEVER) for a, b in zip(parts, parts[1:])]
            least = min(ranks)
            if least == NEVER:
                return None
            if len(parts) == 2:
                return parts[0], parts[1]
            at = ranks.index(least)
            parts[at:at + 2] = [self.ids[self.text[parts[at]] + self.text[parts[at + 1]]]]
        return None

    def reachable(self, token: int) -> bool:
        """Whether merges can produce the token at all."""
        return len(self.text[token]) == 1 or self.halves(token) is not None

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The tokens that lie at one edge while ``token`` is put together.

        Each comes with the rank of the merge that replaces it by the next.
        """
        edge, until = [], NEVER
        while True:
            edge.append((token, until))
            halves = self.halves(token)
            if halves is None:
                return edge
            until = self.pair_ranks[halves[0] << BITS | halves[1]]
            token = halves[side]

    def _fits(self, left: int, right: int) -> bool:
        """Whether ``right`` may follow ``left``: no merge across their border comes first.

        Of two equal merges the one further left comes first.
        """
        ranks, starts = self.pair_ranks, self.left_edge(right)
        for a, a_until in self.right_edge(left):
            a <<= BITS
            for b, b_until in starts:
                rank = ranks.get(a | b)
                if rank is not None and rank < a_until and rank <= b_until:
                    return False
        return True


def read_tiktoken(path: str) -> MergeRules:
    """Rules of a rank file: one base64 token and its rank on each line.

    Any two tokens whose joined bytes are a token merge at that token's rank.
    """
    with open(path, "rb") as lines:
        ids = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    ranks = {}
    for text, token in ids.items():
        for at in range(1, len(text)):
            left, right = ids.get(text[:at]), ids.get(text[at:])
            if left is not None and right is not None:
                ranks[left << BITS | right] = token
    return MergeRules(ids, ranks, whole_pieces=True)


def read_json(path: str) -> tuple[MergeRules, list[str]]:
    """Rules and special strings of a byte-level ``tokenizer.json``."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    symbols = byte_symbols()
    specials = [token["content"] for token in content["added_tokens"]]
    vocabulary = content["model"]["vocab"]
    ids = {bytes(symbols[c] for c in token): number
           for token, number in vocabulary.items() if token not in specials}
    pairs = (pair if isinstance(pair, list) else pair.split(" ")
             for pair in content["model"]["merges"])
    ranks = {vocabulary[a] << BITS | vocabulary[b]: rank for rank, (a, b) in enumerate(pairs)}
    return MergeRules(ids, ranks, whole_pieces=False), specials


class _Transducer:
    """States and transitions over bytes, built on first use.

    A place is one number: output so far, last token before it plus one (0 at
    the start of a piece), node of the bytes since.
    """

    def __init__(self, rules: MergeRules):
        self.rules = rules
        # The transitions of a state by byte; under None, the places that define it.
        self.start: dict = {None: (ROOT,)}
        self.states: dict[tuple, dict] = {(ROOT,): self.start}

    def _step(self, state: dict, byte: int) -> tuple[dict, int]:
        """Build the transition of ``state`` on ``byte``: the next state and the output.

        Frequent states come up early and stay; once there are enough, new ones are not kept.
        """
        rules, places, ended = self.rules, [], None
        for place in state[None]:
            child = rules.children.get((place & MASK) << 8 | byte)
            if child is None:
                continue
            if ended is None and (token := rules.token_at.get(child)) is not None:
                before = place >> BITS & MASK
                if rules.reachable(token) and (not before or rules.fits(before - 1, token)):
                    ended = (place >> 2 * BITS) + 1 << 2 * BITS | token + 1 << BITS
            if child in rules.inner:
                places.append(place & ~MASK | child)
        places.append(ended)
        places, output = self.split_output(places)
        places = tuple(places)
        following = self.states.get(places)
        if following is None:
            following = {None: places}
            if len(self.states) >= MAX_STATES:
                return following, output
            self.states[places] = following
        state[byte] = step = following, output
        return step


class TokenTransducer(_Transducer):
    """Token ids: each transition gives the last token of the text up to there."""

    @staticmethod
    def split_output(places):
        kept = [place & (1 << 2 * BITS) - 1 for place in places]
        return kept, (kept[-1] >> BITS) - 1

    def _chain(self, last: list[int], end: int) -> list[int]:
        """The tokens of the text up to ``end``, first one first."""
        found, text = [], self.rules.text
        while end > 0:
            found.append(last[end - 1])
            end -= len(text[found[-1]])
        return found[::-1]

    def run(self, piece: bytes) -> tuple[int, ...]:
        state, last, settled = self.start, [], []
        for byte in piece:
            step = state.get(byte)
            state, token = step if step is not None else self._step(state, byte)
            last.append(token)
            if len(last) >= SETTLE_EVERY:
                self._settle(state, last, settled)
        return (*settled, *self._chain(last, len(last)))

    def _settle(self, state: dict, last: list[int], settled: list[int]) -> None:
        """Emit the tokens on which every place that is still open agrees."""
        chains = [self._chain(last, len(last) - self.rules.depth[place & MASK])
                  for place in state[None]]
        agreed = 0
        for tokens in zip(*chains):
            if len(set(tokens)) > 1:
                break
            agreed += 1
        settled += chains[0][:agreed]
        del last[:sum(len(self.rules.text[token]) for token in chains[0][:agreed])]


class CountTransducer(_Transducer):
    """Token counts: each transition carries how many more tokens are settled."""

    @staticmethod
    def split_output(places):
        least = min(places) >> 2 * BITS
        return [place - (least << 2 * BITS) for place in places], least

    def run(self, piece: bytes) -> int:
        state, total = self.start, 0
        for byte in piece:
            step = state.get(byte)
            state, settled = step if step is not None else self._step(state, byte)
            total += settled
        return total + (state[None][-1] >> 2 * BITS)


class _Pieces(dict):
    """Output by match of the split pattern, remembered for the pieces seen first, the frequent ones among them."""

    cut = staticmethod(regex.compile(SPLIT_PATTERN).findall)

    def __init__(self, transducer: _Transducer):
        super().__init__()
        self.transducer = transducer

    def __missing__(self, piece: str):
        data, rules = piece.encode(), self.transducer.rules
        token = rules.ids.get(data) if rules.whole_pieces else None
        output = self.transducer.run(data) if token is None else self.single(token)
        if len(piece) <= LONG_PIECE and len(self) < MAX_PIECES:
            self[piece] = output
        return output


class Encoder(_Pieces):
    """Encodes texts to token ids."""

    def __init__(self, rules: MergeRules):
        super().__init__(TokenTransducer(rules))

    @staticmethod
    def single(token: int) -> tuple[int, ...]:
        return (token,)

    def encode(self, text: str) -> array:
        return array("i", chain.from_iterable(map(self.__getitem__, self.cut(text))))


class Counter(_Pieces):
    """Counts the tokens of texts; each special string inside a text is one token."""

    def __init__(self, rules: MergeRules, specials: list[str]):
        super().__init__(CountTransducer(rules))
        self.specials = specials
        self.split = regex.compile("|".join(map(regex.escape, specials)) or r"(?!)").split

    @staticmethod
    def single(token: int) -> int:
        return 1

    def count(self, text: str) -> int:
        if not any(special in text for special in self.specials):
            return sum(map(self.__getitem__, self.cut(text)))
        parts = self.split(text)
        return len(parts) - 1 + sum(map(self.count, parts))
