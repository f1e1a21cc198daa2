"""SentencePiece normalisation rules, such as NFKC, as a byte-level transducer.

A model serialises the rules as the length of a double-array automaton, its 32-bit units, and the
null-terminated replacement strings. A state's arc for a given byte is unit ``state ^ byte``.
"""

import numpy as np

_BYTES = np.arange(1, 256)
# Bit masks for the fields of a unit. Bits 10 and up encode the offset to the arc's target.
_LABEL = 0x800000FF
_ENDS_RULE = 0x100
_FAR_TARGET = 0x200
_REPLACEMENT = 0x7FFFFFFF


class RewriteRules:
    """Applies leftmost-longest-match replacements, leaving unmatched bytes unchanged."""

    def __init__(self, table: bytes):
        units_end = 4 + int.from_bytes(table[:4], "little")
        units = np.frombuffer(table[4:units_end], "<u4").astype(np.int64)
        replacements = table[units_end:]
        targets = np.arange(len(units)) ^ (
            units >> 10 << np.where(units & _FAR_TARGET, 8, 0)
        )

        def decode_arc(unit_index: int) -> tuple[int, bytes | None]:
            target = int(targets[unit_index])
            if not units[unit_index] & _ENDS_RULE:
                return target, None
            start = units[target] & _REPLACEMENT
            return target, replacements[start : replacements.index(0, start)]

        # Transition table: state -> byte -> (next state, replacement if a rule ends there).
        self._arcs: dict[int, dict[int, tuple[int, bytes | None]]] = {}
        pending = targets[:1].tolist()
        while pending:
            if (state := pending.pop()) not in self._arcs:
                labels = _BYTES[units[state ^ _BYTES] & _LABEL == _BYTES].tolist()
                self._arcs[state] = {byte: decode_arc(state ^ byte) for byte in labels}
                pending += [target for target, _ in self._arcs[state].values()]
        self._start = next(iter(self._arcs), None)

    def apply(self, text: bytes) -> bytes:
        """Return the rewritten text."""
        if not self._arcs:
            return text
        chunks, start = [], 0
        while start < len(text):
            state = self._start
            end = start + 1
            output = text[start : start + 1]
            for pos in range(start, len(text)):
                if text[pos] not in self._arcs[state]:
                    break
                state, replacement = self._arcs[state][text[pos]]
                if replacement is not None:
                    end, output = pos + 1, replacement
            chunks.append(output)
            start = end
        return b"".join(chunks)

    def reads(self, byte: int) -> bool:
        """Return whether the byte appears in any rule's input pattern."""
        return any(byte in arcs for arcs in self._arcs.values())

    def endings(self) -> set[tuple[int, bytes]]:
        """Return the ``(last matched byte, replacement)`` pair for each rule."""
        arcs = (arc for state_arcs in self._arcs.values() for arc in state_arcs.items())
        return {(byte, output) for byte, (_, output) in arcs if output is not None}
