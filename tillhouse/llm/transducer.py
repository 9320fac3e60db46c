"""Compile a byte-level BPE tokenizer into a deterministic transducer that counts tokens.

The transducer composes three state machines: one scans bytes for special tokens and complete characters, one
splits characters into pre-tokens, and one merges each pre-token's bytes into tokens. Each buffers only what further
input could still change, which is bounded (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023), so
the state space is finite. It is far too large to enumerate, so transitions are compiled lazily on first use.
"""

from __future__ import annotations

import json
from functools import cache, lru_cache
from itertools import pairwise
from math import inf
from os.path import commonprefix

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

# End-of-text sentinel that resets the transducer to its initial state. This byte never occurs in UTF-8.
END = b"\xff"
START = 16

# Contraction suffixes that byte-level tokenizers split into separate pre-tokens.
_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")

# (undecoded bytes, character class of the current pre-token, buffered characters, bytes not yet emitted)
State = tuple[bytes, str, bytes, bytes]


def read_tokenizer(
    tokenizer_json: str,
) -> tuple[tuple[tuple[bytes, bytes], ...], tuple[bytes, ...]]:
    """Parse merges and special tokens from tokenizer JSON. Raise ValueError unless it is plain byte-level BPE."""
    config = json.loads(tokenizer_json)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            [
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ],
        ),
        *(
            token[flag]
            for token in added_tokens
            for flag in ["single_word", "lstrip", "rstrip"]
        ),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(
            "only byte-level BPE tokenizers without normalization can be compiled"
        )
    # The file encodes printable bytes as themselves and all other bytes as code points starting at 256.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_decoder = dict(
        enumerate((byte for byte in range(256) if byte not in printable), 256)
    )
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merges = tuple(
        tuple(part.translate(byte_decoder).encode("latin-1") for part in pair)
        for pair in pairs
    )
    return merges, tuple(token["content"].encode() for token in added_tokens)


@cache
def _character_class(character: bytes) -> str:
    """Classify a character by probing the pre-tokenizer, so the result matches the tokenizer's Unicode version."""
    if character == END:
        return ""
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    samples = {"letter": "a", "number": "1", "symbol": "!"}
    decoded = character.decode(errors="replace")
    return next(
        (
            name
            for name, sample in samples.items()
            if len(pre_tokenize(sample + decoded)) == 1
        ),
        "space",
    )


@cache
def _pretokenize_step(
    run: str, held: bytes, character: bytes
) -> tuple[str, bytes, bytes]:
    """Advance the pre-tokenizer by one character; return its next state and `END`-delimited pre-token output."""
    char_class = _character_class(character)
    if run == "space":
        if char_class == "space":
            return run, character, held
        if character == END:
            return "", b"", held + END
        if held == b" ":
            return char_class, b"", END + held + character
        run = ""
        output = END + held
        replay_chars = [character]
    elif held:
        if held + character in _CONTRACTIONS:
            return "", b"", held + character + END
        if any(suffix.startswith(held + character) for suffix in _CONTRACTIONS):
            return run, held + character, b""
        output = held[:1]
        replay_chars = [char for char in (held[1:], character) if char]
    elif char_class == run:
        return run, b"", character
    else:
        return (
            (char_class, character, END)
            if char_class == "space" or character == b"'"
            else (char_class, b"", END + character)
        )
    held = b""
    for replay_char in replay_chars:
        run, held, step_output = _pretokenize_step(run, held, replay_char)
        output += step_output
    return run, held, output


class Transducer:
    """Lazily compiled transition table, stored as arrays to advance many states in one vectorized step.

    A state is the offset of a 16-cell row indexed by a byte's high nibble. Each cell points to a row indexed by
    the low nibble, whose cells hold the next state and the number of tokens emitted. Row 0 means "not compiled".
    """

    def __init__(
        self, merges: tuple[tuple[bytes, bytes], ...], special_tokens: tuple[bytes, ...]
    ) -> None:
        self._ranks = {pair: rank for rank, pair in enumerate(merges)}
        self._specials = sorted(special_tokens, key=len, reverse=True)
        self._open_specials = {
            special[:end]
            for special in special_tokens
            for end in range(1, len(special))
        }
        self._open_tokens = {
            token[:end] for token in map(b"".join, merges) for end in range(len(token))
        } | {b""}
        self._read = lru_cache(1 << 14)(self._read)
        self._tokens = lru_cache(1 << 16)(self._tokens)
        self._forget()

    def _forget(self) -> None:
        self._targets, self._emitted = np.zeros(1 << 16, np.int32), np.zeros(
            1 << 16, np.uint16
        )
        self.cells = START
        self._offsets: dict[State, int] = {}
        self._states: dict[int, State] = {}
        self._offset((b"", "", b"", b""))

    def keep_only(self, state: int) -> int:
        """Clear all compiled transitions and return the new offset of `state`."""
        saved_state = self._states[state]
        self._forget()
        return self._offset(saved_state)

    def run(
        self, states: np.ndarray, chunks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume each row of bytes from its starting state; return the final states and emitted token counts."""
        token_counts = np.zeros(len(states), np.int64)
        for column in np.ascontiguousarray(chunks.T):
            cells = self._targets.take(states + (column >> 4)) + (column & 15)
            next_states = self._targets.take(cells)
            if not next_states.all():
                uncompiled = np.flatnonzero(next_states == 0)
                cells[uncompiled] = list(
                    map(
                        self._compile,
                        states[uncompiled].tolist(),
                        column[uncompiled].tolist(),
                    )
                )
                next_states[uncompiled] = self._targets[cells[uncompiled]]
            token_counts += self._emitted.take(cells)
            states = next_states
        return states, token_counts

    def _compile(self, state: int, byte: int) -> int:
        row = int(self._targets[state + (byte >> 4)]) or self._new_row()
        cell = row + (byte & 15)
        if not self._targets[cell]:
            next_state, token_count = self._step(self._states[state], bytes([byte]))
            offset = self._offset(next_state)
            (
                self._targets[state + (byte >> 4)],
                self._targets[cell],
                self._emitted[cell],
            ) = (row, offset, token_count)
        return cell

    def _new_row(self) -> int:
        if self.cells == len(self._targets):
            for table in (self._targets, self._emitted):
                table.resize(self.cells + (1 << 20), refcheck=False)
        self.cells += 16
        return self.cells - 16

    def _offset(self, state: State) -> int:
        if state not in self._offsets:
            self._offsets[state] = offset = self._new_row()
            self._states[offset] = state
        return self._offsets[state]

    def _step(self, state: State, byte: bytes) -> tuple[State, int]:
        undecoded, run, held, pending = state
        undecoded, run, held, output, token_count = self._read(
            undecoded + byte, run, held
        )
        if not output:
            return (undecoded, run, held, pending), token_count
        *complete_pretokens, pending = (pending + output).split(END)
        # A token completed by later input starts at one of these split points, so their common token prefix is final.
        split_points = [
            pos for pos in range(len(pending) + 1) if pending[pos:] in self._open_tokens
        ]
        stable_tokens = (
            commonprefix([self._tokens(pending[:pos]) for pos in split_points])
            if split_points[0]
            else ()
        )
        token_count += len(stable_tokens) + sum(
            len(self._tokens(pretoken)) for pretoken in complete_pretokens
        )
        return (
            undecoded,
            run,
            held,
            pending[sum(map(len, stable_tokens)) :],
        ), token_count

    def _read(
        self, undecoded: bytes, run: str, held: bytes
    ) -> tuple[bytes, str, bytes, bytes, int]:
        """Pre-tokenize complete characters. A special token counts as one token and terminates the preceding text."""
        output, special_count = b"", 0
        while undecoded and undecoded not in self._open_specials:
            special = next(
                (
                    special
                    for special in self._specials
                    if undecoded.startswith(special)
                ),
                b"",
            )
            lead = undecoded[0]
            width = len(special) or (
                1 if lead < 0xC0 or lead > 0xF7 else 2 + (lead >= 0xE0) + (lead >= 0xF0)
            )
            if len(undecoded) < width:
                break
            run, held, step_output = _pretokenize_step(
                run, held, END if special else undecoded[:width]
            )
            undecoded, output, special_count = (
                undecoded[width:],
                output + step_output,
                special_count + bool(special),
            )
        return undecoded, run, held, output, special_count

    def _tokens(self, pretoken: bytes) -> tuple[bytes, ...]:
        """Apply BPE merges to adjacent pairs in rank order, leftmost first, until no merge applies."""
        tokens = [pretoken[i : i + 1] for i in range(len(pretoken))]
        ranks = [self._ranks.get(pair, inf) for pair in pairwise(tokens)]
        while ranks and (min_rank := min(ranks)) < inf:
            i = ranks.index(min_rank)
            tokens[i] += tokens.pop(i + 1)
            del ranks[i]
            if i:
                ranks[i - 1] = self._ranks.get((tokens[i - 1], tokens[i]), inf)
            if i < len(ranks):
                ranks[i] = self._ranks.get((tokens[i], tokens[i + 1]), inf)
        return tuple(tokens)
