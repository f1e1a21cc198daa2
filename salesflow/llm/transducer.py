"""A SentencePiece model as a cascade of weighted transducers over the tropical semiring.

1. The *normaliser* applies the model's character rules (see ``rewriting``) and replaces spaces with
   the space marker. Depending on the model, it also adds a leading marker and removes extra spaces.
2. The *lexicon* has a state for every prefix of a piece. At the end of a piece, an arc back to the
   start state emits its id, with the negated score as its cost. An out-of-vocabulary character has
   a higher-cost *byte fallback* arc, which emits the ids of its UTF-8 bytes, or the unknown id if
   the model has no byte pieces.
3. The *grammar* of a unigram model accepts any sequence of pieces. A BPE model's scores are merge
   priorities, so the lowest-cost segmentation may differ from the one merging produces. However, a
   sequence is a valid BPE encoding if and only if every adjacent pair is (van Antwerpen and
   Neubeck, 2024), so the BPE grammar uses the previous piece as its state and gives invalid pairs
   infinite weight. Only one finite-weight path remains, so a BPE lexicon needs no costs.

The cascade is composed with the input on the fly, and the shortest path is the encoding.
"""

from collections.abc import Callable
from functools import lru_cache, partial
from itertools import pairwise
from math import inf

from sentencepiece import sentencepiece_model_pb2 as model_format

from salesflow.llm.rewriting import RewriteRules

SPACE_MARKER = "▁"
# Sentinel that marks the start of a text. This byte never occurs in valid UTF-8.
TEXT_START = b"\xff"

_SPACES = (b" ", SPACE_MARKER.encode())
_BEFORE_TEXT, _IN_TEXT, _SPACE_OWED = range(3)
_PASSED = ""
_FALLBACK_PENALTY = 10.0
_GRAMMAR_ARC_CACHE_SIZE = 2**18


class PieceTransducer:
    """Encoder compiled from a unigram or BPE model whose pieces do not cross word boundaries.

    A text can be split before any space unless the preceding byte is in ``open_ends``. Those bytes
    can end a sequence that the normaliser deletes or rewrites to a space.
    """

    def __init__(self, serialized_model: bytes):
        model = model_format.ModelProto.FromString(serialized_model)
        piece_type = model.SentencePiece
        spec = model.normalizer_spec
        self._rules = RewriteRules(spec.precompiled_charsmap)
        _check_supported(model, self._rules)
        self._is_bpe = model.trainer_spec.model_type == model.trainer_spec.BPE
        self.adds_space = spec.add_dummy_prefix
        self._squeezes = spec.remove_extra_whitespaces
        self._normaliser = _normaliser(self.adds_space, self._squeezes)
        self.open_ends = {symbol[-1] for symbol in (*_SPACES, TEXT_START)} | {
            byte
            for byte, output in self._rules.endings()
            if not output or output.endswith(_SPACES)
        }

        # Surface form of each id: the inverse mapping, used for decoding.
        self.surfaces = [b""] * len(model.pieces)
        self._lexicon = {}
        self._costs = {}
        self._byte_ids = {}
        for piece_id, entry in enumerate(model.pieces):
            if entry.type == piece_type.NORMAL:
                self.surfaces[piece_id] = entry.piece.replace(
                    SPACE_MARKER, " "
                ).encode()
                self._costs[entry.piece] = -entry.score
                self._lexicon[entry.piece] = (
                    (piece_id,),
                    0.0 if self._is_bpe else -entry.score,
                )
                for end in range(1, len(entry.piece)):
                    self._lexicon.setdefault(entry.piece[:end], ())
            elif entry.type == piece_type.BYTE:
                self.surfaces[piece_id] = bytes.fromhex(entry.piece[3:5])
                self._byte_ids[self.surfaces[piece_id][0]] = piece_id
            elif entry.type == piece_type.UNKNOWN:
                self.surfaces[piece_id] = model.trainer_spec.unk_surface.encode()
                self._unknown_id = piece_id
        max_cost = max(self._costs.values())
        self._fallback_weight = 0.0 if self._is_bpe else max_cost + _FALLBACK_PENALTY
        self._prefix_tree = _prefix_tree(self._lexicon) if self._is_bpe else {}
        self._longest_piece = max(map(len, self._costs))
        self._may_follow = lru_cache(_GRAMMAR_ARC_CACHE_SIZE)(
            partial(_is_valid_bpe_pair, self._costs.get)
        )

    def encode(self, word: bytes) -> list[int]:
        """Return the token ids of a text, or of a segment from one run of spaces to a later one."""
        search = self._shortest_path_in_grammar if self._is_bpe else self._shortest_path
        ids = search(self._normalised(word))
        if self._byte_ids:
            return ids
        # Collapse consecutive unknown ids into one.
        return [
            curr
            for prev, curr in pairwise([None, *ids])
            if not prev == curr == self._unknown_id
        ]

    def _normalised(self, word: bytes) -> str:
        state = _BEFORE_TEXT if word.startswith(TEXT_START) else _IN_TEXT
        symbols = []
        for char in self._rules.apply(word.removeprefix(TEXT_START)).decode():
            output, state = self._normaliser[state][char == " "]
            symbols.append(output if char == " " else output + char)
        if self._squeezes:
            return "".join(symbols).rstrip(SPACE_MARKER)
        # Add the leading marker even if the rules delete the entire text.
        return "".join(symbols) or SPACE_MARKER * (
            self.adds_space and word != TEXT_START
        )

    def _shortest_path(self, symbols: str) -> list[int]:
        """Find the shortest path through the acyclic lattice by relaxing arcs in input order."""
        length = len(symbols)
        distances = [0.0] + [inf] * length
        paths = [None] * (length + 1)
        for start in range(length):
            for end in range(start + 1, length + 1):
                arc = self._lexicon.get(piece := symbols[start:end])
                if arc or end == start + 1:
                    ids, weight = arc or self._byte_fallback(piece)
                    if distances[start] + weight < distances[end]:
                        distances[end], paths[end] = distances[start] + weight, (
                            ids,
                            paths[start],
                        )
                if arc is None:
                    break
        return _backtrack_ids(paths[length])

    def _shortest_path_in_grammar(self, symbols: str) -> list[int]:
        """Find the BPE encoding by depth-first search with backtracking.

        Arc weights are zero or infinite, so the first complete path is the shortest. Longer pieces
        are tried first, so most of the composition is never built. At most one finite-weight path
        reaches each position, so no position is visited twice.
        """
        is_valid_pair = self._may_follow
        root = self._prefix_tree
        max_piece_len = self._longest_piece
        path = [""]
        backtrack_stack = []
        start = 0
        length = len(symbols)
        while start < length:
            node = root
            for char in symbols[start : start + max_piece_len]:
                if char not in node:
                    break
                node = node[char]
            arcs = node[_PASSED] or (symbols[start], None)
            while not is_valid_pair(path[-1], arcs[0]):
                arcs = arcs[1]
                while not arcs:
                    start = start - len(path.pop())
                    arcs = backtrack_stack.pop()
            path.append(arcs[0])
            backtrack_stack.append(arcs[1])
            start += len(arcs[0])
        ids = []
        for piece in path[1:]:
            ids += (self._lexicon.get(piece) or self._byte_fallback(piece))[0]
        return ids

    def _byte_fallback(self, char: str) -> tuple[tuple[int, ...], float]:
        if not self._byte_ids:
            return (self._unknown_id,), self._fallback_weight
        return (
            tuple(self._byte_ids[byte] for byte in char.encode()),
            self._fallback_weight,
        )


def _prefix_tree(lexicon: dict[str, tuple]) -> dict:
    """Build a character trie from the lexicon and return its root.

    Each node's ``_PASSED`` entry is a linked list of the pieces matched on the path to that node,
    longest first. The first character always counts as a piece because it has a fallback arc.
    """
    nodes = {"": {_PASSED: None}}
    for prefix in sorted(lexicon):
        parent = nodes[prefix[:-1]]
        parent_matches = parent[_PASSED]
        matches = (
            (prefix, parent_matches)
            if lexicon[prefix] or not parent_matches
            else parent_matches
        )
        nodes[prefix] = parent[prefix[-1]] = {_PASSED: matches}
    return nodes[""]


def _is_valid_bpe_pair(cost_of: Callable, last: str, piece: str) -> bool:
    """Return whether applying BPE merges to ``last + piece`` yields exactly those two pieces."""
    parts = list(last + piece)
    costs = [cost_of(left + right, inf) for left, right in pairwise(parts)]
    while (min_cost := min(costs, default=inf)) < inf:
        i = costs.index(min_cost)
        parts[i] += parts.pop(i + 1)
        del costs[i]
        if i > 0:
            costs[i - 1] = cost_of(parts[i - 1] + parts[i], inf)
        if i < len(costs):
            costs[i] = cost_of(parts[i] + parts[i + 1], inf)
    return parts == ([last, piece] if last else [piece])


def _backtrack_ids(path: tuple | None) -> list[int]:
    """Return the ids along a path stored as a linked list of (last arc's ids, previous path)."""
    reversed_ids = []
    while path:
        ids, path = path
        reversed_ids += ids[::-1]
    return reversed_ids[::-1]


def _normaliser(
    add_prefix: bool, collapse_spaces: bool
) -> dict[int, tuple[tuple[str, int], ...]]:
    """Build the transition table for whitespace normalisation.

    Each state maps to two (output, next state) pairs: one for a non-space character, which the
    caller appends to the output, and one for a space.
    """
    prefix = SPACE_MARKER if add_prefix else ""
    on_leading_space = (
        ("", _BEFORE_TEXT) if collapse_spaces else (prefix + SPACE_MARKER, _IN_TEXT)
    )
    on_inner_space = ("", _SPACE_OWED) if collapse_spaces else (SPACE_MARKER, _IN_TEXT)
    return {
        _BEFORE_TEXT: ((prefix, _IN_TEXT), on_leading_space),
        _IN_TEXT: (("", _IN_TEXT), on_inner_space),
        _SPACE_OWED: ((SPACE_MARKER, _IN_TEXT), ("", _SPACE_OWED)),
    }


def _check_supported(model: "model_format.ModelProto", rules: RewriteRules) -> None:
    piece_type = model.SentencePiece
    trainer = model.trainer_spec
    spec = model.normalizer_spec
    checks = {
        "is neither unigram nor BPE": trainer.model_type
        not in (trainer.UNIGRAM, trainer.BPE),
        "rewrites spaces": rules.reads(ord(" ")),
        "writes runs of spaces": any(b"  " in output for _, output in rules.endings()),
        "does not mark spaces": not spec.escape_whitespaces,
        "has pieces that span words": any(
            SPACE_MARKER in p.piece.lstrip(SPACE_MARKER) for p in model.pieces
        ),
        "has user-defined or unused pieces": any(
            entry.type in (piece_type.USER_DEFINED, piece_type.UNUSED)
            for entry in model.pieces
        ),
    }
    if reasons := [reason for reason, failed in checks.items() if failed]:
        raise ValueError(f"cannot compile a model that {' and '.join(reasons)}")
