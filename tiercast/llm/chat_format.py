"""Format conversations for training with any chat template, and find what each turn became.

The template is a black box from a list of turns to a string. Turns are located by rendering
one prefix of the conversation after the other: what a longer prefix adds is the next turn. A
template whose longer output doesn't start with the shorter one rewrites history, and such a
conversation is reported instead of being given wrong spans. Loss falls on assistant texts only.
"""

from __future__ import annotations

import hashlib
import os.path
import re
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]
Template = Callable[[list[Turn]], str]

# Strings that steer the default format; inside a text each gets a backslash before it.
CONTROL = re.compile(r"\\|###|</turn>")
CONTROL_IN_ROLE = re.compile(r"\\|###|</turn>|:")
ESCAPED = re.compile(r"\\(\\|###|</turn>|:)")
TURN = re.compile(r"### ((?:\\.|[^\\:])*): ((?:\\.|[^\\])*?)</turn>\n", re.S)


def marked_turns(turns: list[Turn]) -> str:
    """The default template: `### role: text</turn>` and a line end for each turn."""
    return "".join(f"### {CONTROL_IN_ROLE.sub(r'\\\g<0>', role)}: {CONTROL.sub(r'\\\g<0>', text)}</turn>\n"
                   for role, text in turns)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1", text)


def read_turns(formatted: str) -> list[Turn]:
    """The turns that the default template wrote."""
    return [(unescape(role), unescape(text)) for role, text in TURN.findall(formatted)]


def turn_ends(turns: list[Turn], render: Template) -> list[int] | None:
    """Where each turn ends in the rendered conversation; None if the template rewrites history.

    Every full prefix is rendered and compared with the one before it, however long the conversation,
    so a template that rewrites history only at some lengths is noticed too.
    """
    ends, shorter = [], ""
    for k in range(1, len(turns) + 1):
        longer = render(turns[:k])
        if not longer.startswith(shorter):
            return None
        ends.append(len(longer))
        shorter = longer
    return ends


def text_span(turns: list[Turn], k: int, start: int, end: int, render: Template) -> tuple[int, int]:
    """Where the text of turn k stands within the turn's own span: what surrounds it is found by
    rendering two other texts in its place, after all the turns before it."""
    a, b = (render([*turns[:k], (turns[k][0], text)])[start:] for text in ("0", "1"))
    head = len(os.path.commonprefix([a, b]))
    return start + head, end - (len(a) - head - 1)


def format_conversations(rows: DataFrame, render: Template = marked_turns) -> DataFrame:
    """One row per conversation: conv_id, formatted text, turn ends, loss ranges, rewrites.

    `rows` has conv_id, turn, role and text. Turns are ordered by number, null first, then by
    role and text, repeated rows included; a null role or text is empty. All rows without a
    conv_id make one conversation. `turn_ends` and `loss` (start and end of each assistant text,
    in characters) are null if the template rewrites history, which `rewrites` tells.
    """

    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for one in range(0, batch.num_rows, 256):
                part = batch.slice(one, 256)
                texts, all_ends, losses = [], [], []
                for turns in part.column("turns").to_pylist():
                    said = [(t["role"] or "", t["text"] or "") for t in turns]
                    ends = turn_ends(said, render)
                    texts.append(render(said))
                    all_ends.append(ends)
                    losses.append(None if ends is None else [
                        list(text_span(said, k, start, end, render))
                        for k, (start, end) in enumerate(zip([0, *ends], ends)) if said[k][0] == "assistant"])
                yield pa.RecordBatch.from_arrays(
                    [part.column("conv_id"), pa.array(texts, pa.string()), pa.array(all_ends, pa.list_(pa.int64())),
                     pa.array(losses, pa.list_(pa.list_(pa.int64()))), pa.array([e is None for e in all_ends])],
                    ["conv_id", "formatted", "turn_ends", "loss", "rewrites"])

    # a conversation becomes one training text, so its turns have to meet in one row
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    kind = whole.schema["conv_id"].dataType.simpleString()
    return whole.mapInArrow(build, f"conv_id {kind}, formatted string, turn_ends array<long>, "
                                   "loss array<array<long>>, rewrites boolean")


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of the turns and of the text under the loss mask, read from formatted conversations.

    turns_sha256 covers role, line end, text, line end of every turn; loss_sha256 the unescaped
    assistant texts one after another. Only for output of the default template.
    """

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                text, turns = row["formatted"], read_turns(row["formatted"])
                learned = "".join(unescape(text[a:b]) for a, b in row["loss"])
                out.append({"conv_id": row["conv_id"], "n_turns": len(turns),
                            "turns_sha256": sha256("".join(f"{role}\n{said}\n" for role, said in turns)),
                            "loss_chars": len(learned), "loss_sha256": sha256(learned), "formatted_chars": len(text)})
            yield pa.RecordBatch.from_pylist(out, pa.schema([
                batch.schema.field("conv_id"), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]))

    kind = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.select("conv_id", "formatted", "loss").mapInArrow(
        digest, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                "formatted_chars long")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
