"""Chat formatting for training, with any template as a black box.

A template is a function from a list of turns to text. To learn which part of
the output belongs to which turn, successive prefixes of the conversation are
rendered and neighbouring outputs compared: what a turn adds is its span.
Rendering the turn once more without its text shows where the text lies in
it. A template that changes earlier output when a turn is added is detected
the same way.

Control strings inside texts are escaped first, so that no text can close or
open a turn, and unescaped when the output is read back.
"""

from __future__ import annotations

import hashlib
import os.path
import re
from collections import deque
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, functions as F

Template = Callable[[list[dict[str, str]]], str]

TRAINED_ROLES = ("assistant",)

TURNS = (
    "conv_id {id}, position bigint, rendered string, start bigint, "
    "text_start bigint, text_end bigint, trained boolean, rewrites boolean"
)
CHATS = (
    "conv_id {id}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint, rewritten_turns bigint"
)


def chat_markup(turns: list[dict[str, str]]) -> str:
    """The default template: role and text between ``<|im_start|>`` and ``<|im_end|>``."""
    return "".join(f"<|im_start|>{t['role']}\n{t['text']}<|im_end|>\n" for t in turns)


_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.S)


def escaped(text: str) -> str:
    """Put a backslash into every ``<|``, and one more where some are there already."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescaped(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _escaped_role(role: str) -> str:
    return escaped(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _unescaped_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescaped(role))


def _text_place(added: str, without: str, text: str) -> tuple[int, int] | None:
    """Where ``text`` lies in ``added``, given the same turn rendered ``without`` it; None if it was altered."""
    if len(added) - len(without) != len(text):
        return None
    at = len(os.path.commonprefix([added, without]))
    for start in range(at, -1, -1):  # the text may begin like what follows it
        if added[start : start + len(text)] == text and added[:start] + added[start + len(text) :] == without:
            return start, start + len(text)
    return None


class _Conversation:
    """Renders one conversation turn by turn, keeping only the turns that are rendered together."""

    def __init__(self, template: Template, earlier: int | None):
        self.template, self.turns = template, deque(maxlen=earlier)
        self.position = self.length = 0

    def add(self, role: str, text: str) -> tuple:
        role, text = _escaped_role(role), escaped(text)
        before_turns = list(self.turns)
        before = self.template(before_turns) if before_turns else ""
        after = self.template([*before_turns, {"role": role, "text": text}])
        blank = self.template([*before_turns, {"role": role, "text": ""}])
        shared = len(before) if after.startswith(before) else len(os.path.commonprefix([before, after]))
        rewrites = shared < len(before)
        added = after[shared:]
        place = None if rewrites else _text_place(added, blank[shared:], text)
        start, end = [self.length + x for x in place] if place else (None, None)
        row = (self.position, added, self.length, start, end, place is not None and role in TRAINED_ROLES, rewrites)
        self.turns.append({"role": role, "text": text})
        self.position += 1
        self.length += len(added)
        return row


def format_chats(turns: DataFrame, template: Template = chat_markup, earlier: int | None = None) -> DataFrame:
    """One row per turn, in order within each partition: what the turn adds to its chat, and where.

    ``turns`` has conv_id, turn, role and text; null roles and texts count as
    empty. Turns are ordered by number (null first), then role and text. ``start``,
    ``text_start`` and ``text_end`` are positions in the whole chat, which is
    the concatenation of ``rendered``. ``trained`` marks texts that take part
    in the loss. ``rewrites`` marks turns that changed earlier output: then
    ``rendered`` begins at the first change and the text has no place.

    Each turn is rendered with all turns before it, which takes time that grows
    with the square of a chat's length. For a template whose output for a turn
    depends on a few turns before it at most, ``earlier`` limits them: then a long conversation takes linear time and no more memory than a short one.
    """

    def render(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chat, current = None, None
        for batch in batches:
            rows = []
            for key, conv_id, role, text in zip(batch["_chat"], batch["conv_id"], batch["role"], batch["text"]):
                if chat is None or key != current:
                    chat, current = _Conversation(template, earlier), key
                rows.append((conv_id, *chat.add(role, text)))
            yield pd.DataFrame(
                rows,
                columns=["conv_id", "position", "rendered", "start", "text_start", "text_end", "trained", "rewrites"],
            ).astype({"text_start": "Int64", "text_end": "Int64"})

    id_type = turns.schema["conv_id"].dataType.simpleString()
    ordered = (
        turns.select(
            "conv_id",
            F.coalesce(F.col("conv_id").cast("string"), F.lit("null")).alias("_chat"),
            "turn",
            F.coalesce("role", F.lit("")).alias("role"),
            F.coalesce("text", F.lit("")).alias("text"),
        )
        .repartition("_chat")
        .sortWithinPartitions("_chat", "turn", "role", "text")
    )
    return ordered.mapInPandas(render, TURNS.format(id=id_type))


class _ReadBack:
    def __init__(self, conv_id):
        self.conv_id, self.turns, self.rewritten = conv_id, 0, 0
        self.loss_chars = self.chars = 0
        self.turn_digest, self.loss_digest = hashlib.sha256(), hashlib.sha256()

    def add(self, rendered: str, start: int, text_start, text_end, trained: bool, rewrites: bool) -> None:
        for role, text in _TURN.findall(rendered):
            self.turns += 1
            self.turn_digest.update(f"{_unescaped_role(role)}\n{unescaped(text)}\n".encode())
        if trained:
            text = unescaped(rendered[int(text_start) - start : int(text_end) - start])
            self.loss_chars += len(text)
            self.loss_digest.update(text.encode())
        self.chars += len(rendered)
        self.rewritten += rewrites

    def row(self) -> tuple:
        return (
            self.conv_id, self.turns, self.turn_digest.hexdigest(), self.loss_chars,
            self.loss_digest.hexdigest(), self.chars, self.rewritten,
        )


def read_chats(formatted: DataFrame) -> DataFrame:
    """One row per chat, read back from the output of ``format_chats`` with the default template.

    Turns and roles are parsed from the markup and unescaped; the trained
    text is what lies under the loss mask. Rows may come in any order.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chat = None
        columns = [c.split()[0] for c in CHATS.split(", ")]
        for batch in batches:
            done = []
            for conv_id, position, *turn in batch.itertuples(index=False):
                if position == 0:
                    done += [chat.row()] if chat else []
                    chat = _ReadBack(None if pd.isna(conv_id) else conv_id)
                chat.add(*turn)
            yield pd.DataFrame(done, columns=columns)
        if chat:
            yield pd.DataFrame([chat.row()], columns=columns)

    together = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "position")
    return together.mapInPandas(read, CHATS.format(id=formatted.schema["conv_id"].dataType.simpleString()))
