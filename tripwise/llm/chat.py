"""Chat formatting with any template, and the training mask read off its output.

The template is a black box that turns a list of messages into one string. It is
given the conversation turn by turn; what each output adds to the one before is
that turn's span. A template that changes what it wrote earlier is found out the
same way.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Message = tuple[str, str]
Template = Callable[[list[Message]], str]

_OPEN, _HIDDEN = re.compile(r"<(\\*)\|"), re.compile(r"<\\(\\*)\|")
_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def escape(text: str) -> str:
    """Add a backslash inside every ``<|``, so that a text cannot hold a control string."""
    return _OPEN.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return _HIDDEN.sub(r"<\1|", text)


def marked_turns(messages: list[Message]) -> str:
    """The default template: each turn between ``<|im_start|>role`` and ``<|im_end|>``, texts escaped."""
    line = lambda role: escape(role.replace("\\", "\\\\").replace("\n", "\\n"))
    return "".join(f"<|im_start|>{line(role)}\n{escape(text)}<|im_end|>\n" for role, text in messages)


def read_marked_turns(formatted: str) -> list[Message]:
    """Recover the messages from the default template's output."""
    role = lambda s: re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(s))
    return [(role(m[1]), unescape(m[2])) for m in _TURN.finditer(formatted)]


def turn_spans(messages: list[Message], template: Template) -> tuple[str, list[tuple[int, int, int, int]], bool]:
    """Format a conversation; find each turn's span and, inside it, the span of its text.

    The text's place is found with two probes that differ only in a one-letter
    text: what they share on either side belongs to the template. The last value
    is true if the template rewrote earlier turns; there are no spans then.
    """
    before, spans = "", []
    for i, (role, _) in enumerate(messages):
        now = template(messages[: i + 1])
        if not now.startswith(before):
            return template(messages), [], True
        one, two = (template([*messages[:i], (role, letter)]) for letter in "ab")
        head = next((k for k in range(min(len(before), len(one)), len(one)) if one[k] != two[k : k + 1]), len(one))
        spans.append((len(before), len(now), head, len(now) - (len(one) - head - 1)))
        before = now
    return before, spans, False


def format_conversations(turns: DataFrame, template: Template = marked_turns) -> DataFrame:
    """Format every conversation and locate its turns.

    ``turns`` needs conv_id, turn, role and text; other columns are ignored. Rows
    are taken by turn, equal turn numbers by role and text; null roles and texts
    are empty, and rows without a conv_id form one conversation. Returns conv_id,
    formatted, rewrites_history and spans: role, start and end of each turn,
    text_start and text_end of its text, in characters of ``formatted``. Repeated
    rows are turns of their own; an empty table gives an empty result.
    """
    kind = "array<struct<role:string,start:int,end:int,text_start:int,text_end:int>>"
    schema = f"conv_id long, formatted string, rewrites_history boolean, spans {kind}"
    blank = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    messages = F.sort_array(F.collect_list(F.struct("turn", blank("role"), blank("text"))))
    grouped = turns.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(messages.alias("messages"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv, said in zip(batch.column("conv_id").to_pylist(), batch.column("messages")):
                said = [(m["role"], m["text"]) for m in said.as_py()]
                text, spans, rewritten = turn_spans(said, template)
                names = ("role", "start", "end", "text_start", "text_end")
                spans = [dict(zip(names, (role, *span))) for (role, _), span in zip(said, spans)]
                rows.append({"conv_id": conv, "formatted": text, "rewrites_history": rewritten, "spans": spans})
            yield pa.RecordBatch.from_pylist(rows, schema=_FORMATTED)

    return grouped.mapInArrow(run, schema)


_SPAN = pa.struct([("role", pa.string()), *((n, pa.int32()) for n in ("start", "end", "text_start", "text_end"))])
_FORMATTED = pa.schema(
    [("conv_id", pa.int64()), ("formatted", pa.string()), ("rewrites_history", pa.bool_()), ("spans", pa.list_(_SPAN))]
)
