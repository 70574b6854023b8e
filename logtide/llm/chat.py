"""Chat transcripts parsed into turns with roles, and rendered in one form.

Each line of a transcript is an observation: which speaker marker it begins with,
if any, whether a blank line precedes it, whether it asks a question and how long
it is.  A hidden Markov model has a state for the first and for the further lines
of each role's turns.  Its most likely path (Viterbi) gives every line a role,
also where markers are missing, unusual or part of what somebody says.

A word before a colon is a speaker only if it is a known one, or a name that the chat
repeats and that takes a role nobody known has.  Any other such word ("Warning:") is
part of what is said, and stays.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.llm.shared import ready, slices

ROLES = ("system", "user", "assistant")
SPEAKERS = {
    "system": ("system", "context", "setup"),
    "user": ("user", "human", "question", "q", "prompt", "instruction", "customer", "me", "you"),
    "assistant": ("assistant", "ai", "bot", "answer", "a", "response", "model", "agent", "reply"),
}
_ROLE_OF = {word: role for role, words in enumerate(SPEAKERS.values()) for word in words}
#: A name in brackets, after number signs or before a colon, at the start of a line.
MARKER = re.compile(r"\s*(?:(?:\[|<\|?|\*\*)(\w{1,20})(?:\]|\|?>|:?\*\*):?|#{1,4}\s*(\w{1,20}):?(?=\s*$)|(?:#{1,4}\s*)?(\w{1,20})\s?:(?!//))\s*")

NAMED, NO_MARKER = 3, 4
#: Probability of a marker in a role's first line: its own, another role's, a
#: name, none; and in a further line: any role's, a name, none.
FIRST, FURTHER = (0.8, 0.02, 0.06, 0.10), (0.004, 0.02, 0.968)
#: Who speaks first, and who speaks after whom, in the order of ROLES.
OPENING = np.array([0.2, 0.7, 0.1])
NEXT = np.array([[0.02, 0.93, 0.05], [0.01, 0.04, 0.95], [0.01, 0.95, 0.04]])
#: Chance that a line ends its turn; that a blank line precedes a first line and a
#: further one; that a role's line asks a question; typical characters in its lines.
ENDS = 0.35
AFTER_BLANK = (0.5, 0.02)
ASKS = (0.02, 0.25, 0.08)
LENGTH = (150.0, 150.0, 300.0)


def _model() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Logarithms: start and moves between states, and markers by state.  State
    ``r`` is the first line of role r's turn, ``r + 3`` a further one."""
    start = np.concatenate((OPENING, np.full(3, 1e-12)))
    moves = np.full((6, 6), 1e-12)
    marks = np.empty((6, 5))
    for role in range(3):
        for state in (role, role + 3):
            moves[state, :3] = ENDS * NEXT[role]
            moves[state, role + 3] = 1 - ENDS
        marks[role] = [FIRST[1], FIRST[1], FIRST[1], FIRST[2], FIRST[3]]
        marks[role, role] = FIRST[0]
        marks[role + 3] = [FURTHER[0], FURTHER[0], FURTHER[0], FURTHER[1], FURTHER[2]]
    return np.log(start), np.log(moves), np.log(marks)


_START, _MOVES, _MARKS = _model()


def _marker(line: str) -> tuple[str | None, int]:
    """The lower-case word that marks the start of a line, and where the words after it begin."""
    found = MARKER.match(line)
    return (next(filter(None, found.groups())).lower(), found.end()) if found else (None, 0)


def speakers(marks: list[str | None]) -> dict[str, int]:
    """The role of every word that names a speaker, given the marks of a chat's lines.

    The user's and the assistant's roles, where no known word takes them, go to the
    names repeated most, in the order in which they first speak.  With fewer such
    names than free roles none is a speaker.
    """
    counts = Counter(mark for mark in marks if mark)
    known = {mark: _ROLE_OF[mark] for mark in counts if mark in _ROLE_OF}
    free = [role for role in (1, 2) if role not in known.values()]
    repeated = [name for name, count in counts.most_common() if count > 1 and name not in known][:len(free)]
    if len(repeated) == len(free):
        known |= zip(sorted(repeated, key=marks.index), free)
    return known


def line_scores(kinds: np.ndarray, lines: list[str], blank_before: list[bool]) -> np.ndarray:
    """The logarithm of each line's probability in every state."""
    asks = np.array([line.rstrip().endswith("?") for line in lines])[:, None]
    sizes = np.array([len(line) for line in lines], float)[:, None]
    blank = np.array(blank_before)[:, None]
    typical, question = np.tile(LENGTH, 2), np.tile(ASKS, 2)
    gap = np.repeat(AFTER_BLANK, 3)
    return (_MARKS[:, kinds].T - np.minimum(sizes, 2000) / typical - np.log(typical)
            + np.log(np.where(asks, question, 1 - question)) + np.log(np.where(blank, gap, 1 - gap)))


def likeliest_path(seen: np.ndarray) -> np.ndarray:
    """The most likely state of every line (Viterbi)."""
    best, back = _START + seen[0], np.zeros((len(seen), 6), np.int8)
    for i in range(1, len(seen)):
        ways = best[:, None] + _MOVES
        back[i] = ways.argmax(axis=0)
        best = ways.max(axis=0) + seen[i]
    states = np.empty(len(seen), np.int8)
    states[-1] = best.argmax()
    for i in range(len(seen) - 1, 0, -1):
        states[i - 1] = back[i, states[i]]
    return states


def parse_transcript(text: str) -> list[tuple[str, str]]:
    """``(role, words)`` of each turn.  Blank lines within a turn stay."""
    lines, blank_before, gap = [], [], []
    for line in text.split("\n"):
        if line.strip():
            lines.append(line)
            blank_before.append(bool(gap))
            gap = []
        elif lines:
            gap.append(line)
    if not lines:
        return []
    marks, after = zip(*map(_marker, lines))
    roles = speakers(list(marks))
    kinds = np.array([roles.get(mark, NAMED) if mark else NO_MARKER for mark in marks])
    states = likeliest_path(line_scores(kinds, lines, blank_before)).tolist()
    turns: list[tuple[str, list[str]]] = []
    for line, state, kind, at, blank in zip(lines, states, kinds.tolist(), after, blank_before):
        if state < 3:
            turns.append((ROLES[state], [line[at:] if kind == state else line]))
        else:
            turns[-1][1].extend(["", line] if blank else [line])
    return [(role, "\n".join(words).strip()) for role, words in turns]


def render_turn(role: str, words: str) -> str:
    return f"<|{role}|>\n{words}\n<|end|>\n"


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "transcript"):
        rows = [(conv, turn, role, words, render_turn(role, words))
                for conv, text in zip(batch["conv_id"].to_pylist(), batch["transcript"].to_pylist())
                for turn, (role, words) in enumerate(parse_transcript(text or ""))]
        kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string())
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)],
                                         ["conv_id", "turn", "role", "text", "rendered"])


def format_chats(transcripts: DataFrame) -> DataFrame:
    """Parse ``transcript`` of every row into turns.

    Returns a row per turn: ``conv_id``, ``turn`` (from 0), ``role``, ``text``
    (without its marker) and ``rendered`` (the turn in canonical form; a chat is
    its turns' forms in order).  A null, empty or blank transcript has no turns.
    Repeated rows are parsed each on their own.  A transcript is parsed whole, in
    memory that grows with its lines.
    """
    ready(transcripts)
    return transcripts.select(F.col("conv_id").cast("long").alias("conv_id"), "transcript").mapInArrow(
        _parse, "conv_id long, turn long, role string, text string, rendered string")
